"""Explicit schemas for streaming sources and for file formats that aren't self-describing."""

FERTILIZER_FACTS = "area string, element string, item string, year int, value double, flag string, fetched_at timestamp_ntz"

PHASE_RECORDS = (
    "record_id bigint, fetched_at timestamp_ntz, country string, period_from string, period_to string, "
    "year int, title string, condition string, phases array<struct<population: bigint>>"
)

DOWNLOADS = "download_id bigint, dataset string, url string, fetched_at timestamp_ntz, body string"

# Schemas of the raw source files.

FERTILIZER_CSV = (
    "area string, element string, item string, year int, value double, flag string"
)

UNDERNOURISHMENT_CSV = (
    "area string, item string, year string, value string, unit string, note string"
)

COUNTRIES_CSV = "iso3 string, iso2 string, name_short string, name_pattern string, continent string, un_region string"

FEED_RECORD_JSON = (
    "struct<country: string, `from`: string, `to`: string, year: int, title: string, condition: string, "
    "phases: array<struct<population: bigint>>>"
)

# Maps the headers of an outlook release file to column names in the ``outlook_wide`` table.
OUTLOOK_HEADERS = {
    "WEO Country Code": "country_code",
    "ISO": "iso",
    "WEO Subject Code": "subject_code",
    "Country": "country",
    "Subject Descriptor": "subject_descriptor",
    "Subject Notes": "subject_notes",
    "Units": "units",
    "Scale": "scale",
    "Country/Series-specific Notes": "series_notes",
    "Estimates Start After": "estimates_start_after",
}
