"""Keys and field mappings for scraped pages. Keys match exactly, including case and whitespace."""

# A film page has a director, a link containing a film id, and no episode count.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"
FILM_ID_PATTERN = r"tt\d{7}"

# Keys that hold a film's title in another language or script.
ALT_TITLES = "alt_titles"
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Aliases for each standard field, highest priority first. The two trailing spaces are intentional.
ALIASES = {
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
    "Release date": ("Released", "Release Date", "Original release"),
    "Composer(s)": ("Theme music composer", "Music by"),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Running time": ("Length",),
}

# Cleaned page columns, mapped to the standard fields they are derived from.
STRING_FIELDS = {"url": "url", "title": "title", "imdb_link": LINK_KEY}
PARSED_FIELDS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_FIELDS = {
    "languages": "Language",
    "country": "Country",
    "production_companies": "Production company(s)",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
FILM_FIELDS = STRING_FIELDS | PARSED_FIELDS | LIST_FIELDS

# Ignored when comparing keys for similarity: non-alphanumeric characters and a plural suffix.
KEY_NOISE_PATTERN = r"s[^\p{L}\p{N}]*\z|[^\p{L}\p{N}]"

# List columns that contain person names.
CREDIT_ROLES = (
    "director",
    "producers",
    "writers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)
AMOUNT_KEYS = (PARSED_FIELDS["box_office"], PARSED_FIELDS["budget"])
