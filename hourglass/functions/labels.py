"""Event labels and the fact measures they feed.

Labels match exactly: case, spaces and accents matter, and anything else is an
unknown label that still reaches the roll-up (it only gives NULL measures).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four tracked labels, in the order the fact table lists their counts.
CLICK = "click"
CONVERSION = "conversion"
QUALIFIED = "qualified"
UNQUALIFIED = "unqualified"
KNOWN_LABELS = (CLICK, CONVERSION, QUALIFIED, UNQUALIFIED)

# Fact count column for each label.
COUNT_COLUMN = {
    CLICK: "clicks",
    CONVERSION: "conversion",
    QUALIFIED: "qualified_application",
    UNQUALIFIED: "disqualified_application",
}

# Lineage tags written in the fact table's ``sources`` column.
BATCH_SOURCE = "Cassandra"
STREAM_SOURCE = "Kafka"


def is_label(label: str, column: str = "custom_track") -> Column:
    """True when the row carries exactly ``label`` (NULL labels give NULL)."""
    return F.col(column) == F.lit(label)


def is_known(column: str = "custom_track") -> Column:
    return F.coalesce(F.col(column).isin(*KNOWN_LABELS), F.lit(False))


def label_count(label: str, column: str = "custom_track") -> Column:
    """Number of rows with ``label``; 0 when there are none."""
    return F.count_if(is_label(label, column))


def click_bid(bid: str = "bid", column: str = "custom_track") -> Column:
    """The bid of a click row, NULL for other rows."""
    return F.when(is_label(CLICK, column), F.col(bid))
