"""The whole star schema as lazy DataFrames, from a dict of source tables.

``build_star`` is the one-shot, in-memory form of the load: nothing is written. The stored,
repeatable form is ``starforge.plans.load``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.impute import FillValue, apply_fills
from starforge.operators.skew import hot_keys_by_column
from starforge.plans import dimensions as dims
from starforge.plans import fact as facts
from starforge.plans import staging
from starforge.plans.snapshot import build_snapshot
from starforge.session import checkpoint_root

# Reporting date of the standard job set; every age-dependent value uses it.
REPORT_DATE = dt.date(2024, 6, 15)


def staging_tables(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "stage_member": staging.stage_member(
            src["members"], src["subscriptions"], src["subscription_plans"]
        ),
        "stage_film": staging.stage_film(
            src["films"], src["studios"], src["film_genres"], src["genres"]
        ),
        "stage_cast": staging.stage_cast(src["credits"], src["people"]),
        "stage_watched": staging.stage_watched(src["diary_entries"]),
        "stage_date": staging.stage_date(src["watch_log"]),
    }


@dataclass
class Star:
    staging: dict[str, DataFrame]
    tables: dict[str, DataFrame]
    fills: dict[str, list[FillValue]] = field(default_factory=dict)
    hot_members: list = field(default_factory=list)
    hot_films: list = field(default_factory=list)


def clean_dimensions(
    stage: dict[str, DataFrame], as_of: dt.date | str | None, viewing_flags: bool = True
) -> tuple[dict[str, DataFrame], dict[str, list[FillValue]]]:
    member, mf = dims.clean_member(stage["stage_member"], as_of)
    film, ff = dims.clean_film(stage["stage_film"])
    cast, cf = dims.clean_cast(stage["stage_cast"])
    watched, wf = dims.clean_watched(stage["stage_watched"]) if viewing_flags else (None, [])
    tables = {
        "dim_member": member,
        "dim_film": film,
        "dim_cast": cast,
        "dim_watched": watched,
        "dim_date": stage["stage_date"],
    }
    fills = {"dim_member": mf, "dim_film": ff, "dim_cast": cf, "dim_watched": wf}
    return tables, fills


def build_star(
    src: dict[str, DataFrame],
    as_of: dt.date | str | None = REPORT_DATE,
    persist_staging: bool = True,
    viewing_flags: bool = True,
) -> Star:
    """All tables as lazy DataFrames.

    The cleaning statistics read each staging dimension once more than the final plan
    does; ``persist_staging`` checkpoints the dimension-sized staging frames (members, films,
    cast) so those passes do not redo the staging joins. They belong to this build alone: the
    next one reads the sources afresh. The snapshot takes the viewing flags from the entries themselves
    and fills them as the viewing dimension does. Without ``viewing_flags`` that dimension, which is as
    large as the diary, isn't cleaned, and the snapshot's rewatch and liked are NULL.
    """
    stage = staging_tables(src)
    if persist_staging:
        for name in ("stage_member", "stage_film", "stage_cast"):
            checkpoint_root(stage[name].sparkSession)
            stage[name] = stage[name].checkpoint()
    tables, fills = clean_dimensions(stage, as_of, viewing_flags)
    # Fact rows are a subset of the raw diary, so its hot keys are found on two columns
    # of the source scan instead of on the joined fact.
    hot = hot_keys_by_column(src["diary_entries"], ["user_id", "film_id"])
    hot_members, hot_films = hot["user_id"], hot["film_id"]
    fact = facts.build_fact(
        src["diary_entries"], stage["stage_member"].select("user_id"), stage["stage_date"],
        hot_members,
    )
    tables["fact_diary"] = fact
    # The snapshot's own join with the members leaves out entries without a known one.
    entries = facts.dated_entries(src["diary_entries"], stage["stage_date"], hot_members)
    if viewing_flags:
        entries = apply_fills(entries, fills["dim_watched"])
    else:
        entries = entries.withColumns({flag: F.lit(None).cast("boolean") for flag in ("rewatch", "liked")})
    tables["snapshot"] = build_snapshot(
        entries, tables["dim_member"], tables["dim_film"], tables["dim_cast"], None, tables["dim_date"],
        as_of, hot_members, hot_films,
    )
    return Star(stage, tables, fills, hot_members, hot_films)
