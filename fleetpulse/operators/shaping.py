"""Rows shaped for the two output tables: the speed table and the raw position archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetpulse.functions.codes import numeric_code, strict_numeric_code
from fleetpulse.functions.ids import row_id


def speed_rows(rides: DataFrame, identity: list[str], write_time: Column | None = None,
               extra: list[str] | None = None, strict: bool = False) -> DataFrame:
    """The speed table's eight columns, then ``extra`` columns.

    ``Uuid`` is derived from ``identity`` so a rerun writes the same ids; ``Lines`` and
    ``Brigade`` become numbers where numeric (NULL otherwise, or an error when ``strict``);
    ``Time`` is the write time, one value per query, not the GPS time.
    """
    code = strict_numeric_code if strict else numeric_code
    now = write_time if write_time is not None else F.current_timestamp()
    return rides.select(
        row_id(*[F.col(c) for c in identity]).alias("Uuid"),
        code(F.col("Lines")).alias("Lines"),
        F.col("Lon"),
        F.col("VehicleNumber"),
        now.alias("Time"),
        F.col("Lat"),
        code(F.col("Brigade")).alias("Brigade"),
        F.col("Speed"),
        *[F.col(c) for c in (extra or [])],
    )


def position_rows(pings: DataFrame, identity: list[str], extra: list[str] | None = None) -> DataFrame:
    """The position archive's seven columns (codes and GPS time kept as text), then ``extra``."""
    return pings.select(
        row_id(*[F.col(c) for c in identity]).alias("Uuid"),
        "Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade",
        *(extra or []),
    )
