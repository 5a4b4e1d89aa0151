"""Impute missing durations and destinations in otherwise valid export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.models.destination import DestinationModel
from tripflow.models.duration import DurationModel
from tripflow.operators.cleaning import IS_DROPPED, validate_rows
from tripflow.operators.constraints import START_TS_LOWER_BOUND
from tripflow.staging import stage_if_large


def impute_dropped_rows(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Recover dropped rows with valid pick-up fields, using models trained on `history`.

    `dest_predicted` and `duration_predicted` flag the imputed values. A destination that is present
    but unparseable is malformed rather than missing, so such rows are excluded.
    """
    dropped = validate_rows(raw).filter(
        f"{IS_DROPPED} AND parsed.user_id + parsed.origin_station IS NOT NULL"
        f" AND parsed.start_ts > {START_TS_LOWER_BOUND}"
        " AND (dest_station IS NULL OR parsed.dest_station IS NOT NULL)"
    )
    incomplete_rows = stage_if_large(dropped.select("period_code", "parsed.*"))
    pickup_cols = ["period_code", "user_id", "start_ts", "origin_station"]
    with_dest = (
        DestinationModel.fit(history)
        .predict(incomplete_rows)
        .selectExpr(
            *pickup_cols,
            "coalesce(dest_station, predicted_dest) AS dest_station",
            "duration_s",
            "dest_station IS NULL AS dest_predicted",
        )
        .filter("dest_station IS NOT NULL")
    )
    with_predicted_duration = DurationModel.fit(history).predict(
        stage_if_large(with_dest)
    )
    return with_predicted_duration.selectExpr(
        *pickup_cols,
        "dest_station",
        "coalesce(duration_s, bigint(rint(predicted_s))) AS duration_s",
        "dest_predicted",
        "duration_s IS NULL AS duration_predicted",
    )
