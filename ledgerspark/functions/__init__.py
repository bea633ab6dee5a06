"""Column expressions shared by the operators; all run inside the JVM."""

from ledgerspark.functions.text import (accession_from_path, first_year, parse_amount,
                                        parse_number, strip_spaces)
from ledgerspark.functions.numeric import safe_log_ratio

__all__ = ["accession_from_path", "first_year", "parse_amount", "parse_number",
           "strip_spaces", "safe_log_ratio"]
