"""Column names and schemas of the observation log and the dialogue scripts."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 32 fields of the observation log, in file order.
LOG_FIELDS = [
    "object",
    "right_ascension",
    "declination",
    "obs_timestamp",
    "program_id",
    "investigators",
    "obs_mode",
    "title",
    "program_type",
    "instrument",
    "category",
    "obs_type",
    "obs_nature",
    "dataset_id",
    "obs_file",
    "release_date",
    "obs_name",
    "obs_id",
    "template_id",
    "template_start",
    "exposition_time",
    "filter_lambda_min",
    "filter_lambda_max",
    "filter",
    "grism",
    "grating",
    "slit",
    "obs_mjd",
    "airmass",
    "seeing",
    "distance",
    "position",
]

# The log as a quote-aware CSV read returns it: 32 nullable strings.
LOG_SCHEMA = StructType([StructField(name, StringType(), True) for name in LOG_FIELDS])

# Delivery columns the archive adds to every record.
DELIVERY_FIELDS = ["shard", "ingested_at"]

# Width of the generic staging table: the 32 fields plus the empty field after
# the trailing comma of every exported line.
STAGING_WIDTH = 33
STAGING_PREFIX = "parametro_"

# The nine columns of the science exposure dataset.
SCIENCE_COLUMNS = [
    "ra_deg",
    "ra_min",
    "ra_sec",
    "dec_deg",
    "dec_min",
    "dec_sec",
    "instrument",
    "exposition_time",
    "template_start_unix",
]

# Galactic rows: the output of the coordinate conversion.
GALACTIC_COLUMNS = ["gal_ra", "gal_dec", "instrument", "exposition_time", "template_start_unix"]
WEEK_COLUMNS = ["obs_date", "adjusted_year", "adjusted_week"]

# The dialogue table: line number, speaker and line of dialogue.
DIALOG_SCHEMA = StructType(
    [
        StructField("line", IntegerType(), True),
        StructField("character", StringType(), True),
        StructField("dialog", StringType(), True),
    ]
)

SCRIPT_DIALOG_SCHEMA = StructType([StructField("script_id", LongType(), True), *DIALOG_SCHEMA.fields])


def staging_schema(width: int = STAGING_WIDTH, prefix: str = STAGING_PREFIX) -> StructType:
    """All-string positional schema ``prefix0 .. prefix{width-1}``."""
    return StructType([StructField(f"{prefix}{i}", StringType(), True) for i in range(width)])
