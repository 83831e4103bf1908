"""Changes between versions of the same record, such as a second visit or a corrected application."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct

from stormledger.functions.numeric import ratio
from stormledger.operators.reshape import explode_records


def get_first_and_last_versions(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `first` and `last` structs for each non-null key with multiple distinct versions. Nulls sort first."""
    version = struct(*order_by, *columns)
    return (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .filter(col("first") != col("last"))
    )


def change_rates(versions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values `changed`, `filled` (from null) and `blanked` (to null) between versions, per column."""

    def build_change_stats(column: str) -> dict[str, object]:
        first = col("first")[column]
        last = col("last")[column]
        changed_count = count_if(~first.eqNullSafe(last))
        return {
            "column_name": column,
            "n": count("*"),
            "changed": changed_count,
            "filled": count_if(first.isNull() & last.isNotNull()),
            "blanked": count_if(first.isNotNull() & last.isNull()),
            "changed_share": ratio(changed_count, count("*")),
        }

    return versions_df.agg(explode_records(map(build_change_stats, columns)))


def flag_agreement(versions_df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Measure each flag's agreement between the versions returned by `get_first_and_last_versions`.

    Only the `n` keys whose flag is 0 or 1 in both versions are counted. Cohen's `kappa` is 1 for perfect
    agreement and 0 for chance agreement. It is null for a constant flag.
    """

    def build_agreement_stats(flag: str) -> dict[str, object]:
        first = col("first")[flag]
        last = col("last")[flag]
        both_unset, raised, withdrawn, both_set = (
            count_if((first == a) & (last == b)) for a in (0, 1) for b in (0, 1)
        )
        n = both_unset + raised + withdrawn + both_set
        first_rate = ratio(withdrawn + both_set, n)
        last_rate = ratio(raised + both_set, n)
        chance_disagreement = first_rate * (1 - last_rate) + last_rate * (
            1 - first_rate
        )
        return {
            "column_name": flag,
            "n": n,
            "raised": raised,
            "withdrawn": withdrawn,
            "agreement": ratio(both_unset + both_set, n),
            "kappa": 1 - ratio(ratio(raised + withdrawn, n), chance_disagreement),
        }

    return versions_df.agg(explode_records(map(build_agreement_stats, flags)))
