"""Filters that every job applies before writing, to exclude erased users and expired days."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, sha2, unhex

from eventfold.operators.joins import salted_join
from eventfold.plans.spec import USER
from eventfold.storage import Table, Warehouse

DIGEST = "user_digest"
# Each digest is 32 bytes.
MAX_BROADCAST_DIGESTS = 1_000_000


def filter_admissible_rows(table: Table, df: DataFrame) -> DataFrame:
    """Drop rows for erased users and expired days, which the table must not store or count."""
    erased_table = erased_users(table.warehouse)
    if USER in df.columns and erased_table.exists():
        df = filter_by_user_digests(df, erased_table.read(), "left_anti")
    return filter_unexpired_rows(table, df)


def erased_users(warehouse: Warehouse) -> Table:
    """Return the table of erased users, which stores digests instead of raw user IDs."""
    return warehouse.derived("erased_users")


def user_digest() -> Column:
    """Return the binary SHA-256 digest of the user ID."""
    return unhex(sha2(USER, 256))


def filter_by_user_digests(df: DataFrame, digests: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) the rows whose user digest is in `digests`.

    Small digest sets are broadcast. Large ones use a salted join, which null user IDs bypass.
    """
    digests = digests.select(DIGEST)
    hashed_df = df.withColumn(DIGEST, user_digest())
    if digests.count() <= MAX_BROADCAST_DIGESTS:
        return hashed_df.join(broadcast(digests), DIGEST, how).drop(DIGEST)
    joined_df = salted_join(
        hashed_df.filter(isnotnull(USER)), digests, [DIGEST], how
    ).drop(DIGEST)
    return joined_df.union(df.filter(isnull(USER))) if how == "left_anti" else joined_df


def last_expired_day(table: Table) -> date | None:
    """Return the table's retention cutoff: the latest day ever expired, or None."""
    return max(
        map(date.fromisoformat, (table.records / "expired").children()), default=None
    )


def advance_retention_cutoff(table: Table, day: date) -> None:
    """Exclude rows on or before `day` from future loads. The cutoff never moves backward."""
    if day > (last_expired_day(table) or date.min):
        (table.records / "expired" / str(day)).write_text("")


def filter_unexpired_rows(table: Table, df: DataFrame) -> DataFrame:
    """Keep the rows dated after the table's retention cutoff, if it has one."""
    cutoff = last_expired_day(table)
    return df.filter(col("event_date") > cutoff) if cutoff else df
