"""Every version of each booking record: what the schedule said at any time and what it says now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a version of a record says, besides its reference.
CONTENT = ("semester", "location", "days", "time_slot", "course_id", "course_name", "enrollment_raw", "capacity_raw")


def booking_history(deliveries: DataFrame) -> DataFrame:
    """Turns the deliveries of each record (``row_ref``) into versions with the time they were valid.

    ``deliveries`` are loaded extract lines. In the order in which they were received
    (then by file and line), one starts a new version if it says something else than
    the one before, also if that was said earlier. Records without a reference are
    left out. Columns: row_ref, version (from 1), valid_from, valid_to (null for the
    current version) and the record's fields.
    """
    of_record = Window.partitionBy("row_ref")
    received = of_record.orderBy("received_at", "file_name", "line_no")
    says = F.struct(*CONTENT)
    given = deliveries.where("row_ref != ''")
    changes = given.withColumn("before", F.lag(says).over(received)).where(F.col("before").isNull() | ~says.eqNullSafe(F.col("before")))
    in_order = of_record.orderBy("received_at", "file_name", "line_no")
    return changes.select(
        "row_ref", F.row_number().over(in_order).alias("version"), F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"), *CONTENT
    )
