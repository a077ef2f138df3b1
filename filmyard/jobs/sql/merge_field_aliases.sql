-- uses: standard_entries
SELECT rec_no, field, source_key, items AS field_value, n_discarded
FROM standard_entries
WHERE has_rule
