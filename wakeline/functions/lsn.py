"""Format and parse log sequence numbers (LSNs), which are positions in the write-ahead log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    shiftleft,
    shiftrightunsigned,
    substring_index,
    when,
)

# One to eight hex digits on each side, and below 2^63 so that the number fits a BIGINT.
_VALID_LSN_PATTERN = r"(?i)\A(?:[0-9a-f]{1,7}|[0-7][0-9a-f]{7})/[0-9a-f]{1,8}\z"


def lsn_text(lsn: Column) -> Column:
    """Format the high and low 32 bits as unpadded upper-case hex, like `1F/A2C08`. This does not sort in LSN order."""
    return concat(
        F.hex(shiftrightunsigned(lsn, 32)), lit("/"), F.hex(lsn.bitwiseAND(0xFFFFFFFF))
    )


def lsn_number(text: Column) -> Column:
    """Parse LSN text into a numeric position, or null if it is invalid."""
    high, low = (
        conv(substring_index(text, "/", side), 16, 10).try_cast("long")
        for side in (1, -1)
    )
    return when(text.rlike(_VALID_LSN_PATTERN), shiftleft(high, 32).bitwiseOR(low))
