"""Check that per-line load cost does not grow with the file count. The files are synthetic."""

from filmyard.plans.intake import read_raw_pages
from filmyard.sources.stretches import FileRange, get_file_sizes, read_split
from tests.building import write_files


def test_read_split_filters_files_with_inset_predicate(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {f"{n:02} it's é 100%.csv": str(n) for n in range(40)}
    )
    split = [FileRange(file) for file in get_file_sizes(spark, input_dir)][::2]
    lines_df = read_split(spark, input_dir, split)
    assert sorted(int(row.value) for row in lines_df.collect()) == list(range(0, 40, 2))
    assert "INSET" in lines_df._jdf.queryExecution().optimizedPlan().toString()
