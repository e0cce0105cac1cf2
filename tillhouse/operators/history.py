"""Slowly changing dimensions: overwrite (type 1), new version (type 2), previous value (type 3).

A feed may hold many rows for one member, in any order. The one that sorts last by `order_by` is
the change; the last of those columns must identify a feed row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup_join, hide_partitioning
from tillhouse.operators.ranking import assign_keys

ARRIVAL_ORDER = ("staging_id",)


class Versioning(Enum):
    """What a type 2 merge does with the `version` column."""

    # A new version is one above the member's highest.
    AFTER_HIGHEST = auto()
    # A new version is one above the current version it replaces, and null if that is null.
    AFTER_CURRENT = auto()
    # A new version is 1, and the number of the version it closes goes up by one.
    BUMP_CLOSED = auto()
    # A new version is 1.
    CONSTANT = auto()


@dataclass(frozen=True)
class Type2Rules:
    """How a feed is merged into a dimension.

    Rows are matched on `member`, and only a difference in a `tracked` column makes a new version.
    Unless `null_safe`, a comparison with null is no difference, as in SQL.
    """

    key: str
    member: str
    tracked: tuple[str, ...]
    order_by: tuple[str, ...] = ARRIVAL_ORDER
    null_safe: bool = False
    versioning: Versioning = Versioning.AFTER_HIGHEST


class MergeResult(NamedTuple):
    """The result of a type 2 merge.

    `versions` is the whole dimension with two more columns: `outcome` is "kept", "closed" or
    "inserted", and `origin_id` is the old surrogate key or the id of the inserted feed row.
    `outdated` holds the changes that are dated before a current version of their member.
    """

    versions: DataFrame
    outdated: DataFrame


def scd2_merge(
    dimension: DataFrame,
    feed: DataFrame,
    rules: Type2Rules,
    effective: date | Column,
    last_key: int | None = None,
) -> MergeResult:
    """Close the versions that a feed changes and open new ones.

    A change closes each current version of its member that began by its `effective` date and
    differs from it, as of the day before. It becomes a new version if no current one remains, and
    inherits nothing: columns the feed lacks are null. New keys follow `last_key`, by default the
    dimension's highest, in feed order. Merging the same feed again changes nothing.
    """
    if last_key is None:
        last_key = max(dimension.agg(F.max(rules.key)).first()[0] or 0, 0)
    omitted = set(rules.tracked) - set(feed.columns)
    blanks = {name: lit(None).cast(dimension.schema[name].dataType) for name in omitted}
    dated = feed.withColumns(blanks | {"valid_from": lit(effective).cast("date")})
    changes = latest_per_key(dated, [rules.member], rules.order_by)
    # Changes that open a version sort first, so their keys are consecutive.
    order = [desc("opens"), rules.order_by[-1]]
    verdicts = assign_keys(
        _classify_changes(dimension, changes, rules), "new_key", order, last_key + 1
    )
    old = _close_versions(dimension, verdicts, rules)
    new = _build_new_versions(verdicts, rules)
    versions = old.unionByName(new, allowMissingColumns=True).select(old.columns)
    return MergeResult(versions, verdicts.filter("outdated").select(feed.columns))


def _join_changes(
    dimension: DataFrame, changes: DataFrame, rules: Type2Rules, how: str
) -> DataFrame:
    """Put its member's `change` beside each version, and whether that `closes` it."""
    offered = changes.select(
        rules.member, struct("valid_from", *rules.tracked).alias("change")
    )
    comparison = (
        "NOT (`{0}` <=> change.`{0}`)" if rules.null_safe else "`{0}` != change.`{0}`"
    )
    differs = " OR ".join(comparison.format(name) for name in rules.tracked)
    closes = f"coalesce(is_current AND valid_from <= change.valid_from AND ({differs}), false)"
    return lookup_join(dimension, offered, rules.member, how=how).withColumn(
        "closes", expr(closes)
    )


def _classify_changes(
    dimension: DataFrame, changes: DataFrame, rules: Type2Rules
) -> DataFrame:
    """The changes that open or close a version or come too late; the others have no effect."""
    after_highest = "coalesce(try_add(max(version), 1), 1)"
    after_current = f"try_add(max_by(version, if(is_current, {rules.key}, NULL)), 1)"
    next_version = {
        Versioning.AFTER_HIGHEST: after_highest,
        Versioning.AFTER_CURRENT: f"if(bool_or(is_current), {after_current}, {after_highest})",
    }.get(rules.versioning, "1")
    members = (
        hide_partitioning(
            _join_changes(dimension, changes, rules, "inner"), rules.member
        )
        .groupBy(rules.member)
        .agg(
            expr("true AS known"),
            expr("bool_or(closes) AS closes_any"),
            expr("bool_or(is_current AND NOT closes) AS stays_current"),
            expr("bool_or(is_current AND valid_from > change.valid_from) AS outdated"),
            expr(f"{next_version} AS next_version"),
        )
    )
    return (
        changes.join(members, rules.member, "left")
        .withColumn("opens", expr("NOT coalesce(stays_current, false)"))
        .filter("opens OR closes_any OR outdated")
    )


def _close_versions(
    dimension: DataFrame, verdicts: DataFrame, rules: Type2Rules
) -> DataFrame:
    bump = int(rules.versioning is Versioning.BUMP_CLOSED)
    # Stored verdicts have a known size, so a day's few reach the dimension without its shuffle.
    compared = dict.fromkeys([rules.member, "valid_from", *rules.tracked])
    closing = verdicts.filter("closes_any").select(*compared)
    return (
        _join_changes(dimension, closing, rules, "left")
        .withColumns(
            {
                "valid_to": expr(
                    "if(closes, date_sub(change.valid_from, 1), valid_to)"
                ),
                "is_current": expr("if(closes, false, is_current)"),
                "version": expr(f"if(closes, try_add(version, {bump}), version)"),
                "outcome": expr("if(closes, 'closed', 'kept')"),
                "origin_id": col(rules.key),
            }
        )
        .select(*dimension.columns, "outcome", "origin_id")
    )


def _build_new_versions(verdicts: DataFrame, rules: Type2Rules) -> DataFrame:
    return verdicts.filter("opens").withColumns(
        {
            rules.key: col("new_key"),
            "valid_to": expr("date(NULL)"),
            "is_current": lit(True),
            "version": expr("if(known, next_version, 1)"),
            "outcome": lit("inserted"),
            "origin_id": col(rules.order_by[-1]),
        }
    )


def overwrite_versions(
    dimension: DataFrame,
    feed: DataFrame,
    member: str,
    columns: Sequence[str],
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Type 1: set `columns` on every version of a member, nulls included, and flag `overwritten`.

    Members that the dimension does not know are ignored.
    """
    needed = dict.fromkeys([member, *columns, *order_by])
    corrections = latest_per_key(feed.select(*needed), [member], order_by).select(
        member, struct(*columns).alias("change")
    )
    values = {
        name: expr(f"if(change IS NULL, `{name}`, change.`{name}`)") for name in columns
    }
    return (
        lookup_join(dimension, corrections, member)
        .withColumns(values)
        .select(*dimension.columns, expr("change IS NOT NULL AS overwritten"))
    )


def shift_column(
    dimension: DataFrame,
    feed: DataFrame,
    member: str,
    column: str,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Type 3: change `column` on current versions, keep the old value and flag `shifted`.

    The old value goes to `previous_<column>`, which other rows keep as it was. Null differs from
    any value and equals null.
    """
    previous = f"previous_{column}"
    if previous not in dimension.columns:
        blank = lit(None).cast(dimension.schema[column].dataType)
        dimension = dimension.withColumn(previous, blank)
    changes = latest_per_key(
        feed.select(member, column, *order_by), [member], order_by
    ).select(member, struct(column).alias("change"))
    differs = f"change IS NOT NULL AND NOT (`{column}` <=> change.`{column}`)"
    return (
        lookup_join(dimension, changes, member)
        .withColumn("shifted", expr(f"is_current <=> true AND {differs}"))
        .withColumns(
            {
                column: expr(f"if(shifted, change.`{column}`, `{column}`)"),
                previous: expr(f"if(shifted, `{column}`, `{previous}`)"),
            }
        )
        .select(*dimension.columns, "shifted")
    )


def rebuild_history(
    feed: DataFrame, member: str, tracked: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Every version that a feed of changes implies, without gaps or overlaps.

    The first of `order_by` is the time of the change. A day's last row stands for the day and
    starts a version if a `tracked` column differs from the day before, null being a value like any
    other. The windows therefore see at most one row per member and day.
    """
    dated = feed.withColumn("valid_from", col(order_by[0]).cast("date"))
    by_day = Window.partitionBy(member).orderBy("valid_from")
    state = struct(*tracked)
    return (
        latest_per_key(dated, [member, "valid_from"], order_by)
        .withColumn("repeats", state.eqNullSafe(lag(state).over(by_day)))
        .filter("NOT repeats")
        .withColumns(
            {
                "valid_to": date_sub(lead("valid_from").over(by_day), 1),
                "version": row_number().over(by_day),
            }
        )
        .select(
            *feed.columns,
            "valid_from",
            "valid_to",
            expr("valid_to IS NULL AS is_current"),
            "version",
        )
    )
