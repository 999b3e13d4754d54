"""Column expressions: text cleaning, date validation, lineage."""

from leaselake.functions.dates import months_to, parse_date_text, validate_date_text
from leaselake.functions.lineage import add_bronze_lineage, add_silver_lineage
from leaselake.functions.text import clean_text, digits_only, normalize_name

__all__ = [
    "add_bronze_lineage",
    "add_silver_lineage",
    "clean_text",
    "digits_only",
    "months_to",
    "normalize_name",
    "parse_date_text",
    "validate_date_text",
]
