"""Identity resolution from shared accounts, and referral chains from invitations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull

from eventfold.functions.aggregates import earliest
from eventfold.functions.params import STRING_SLOT, param
from eventfold.operators.events import filter_events, user_events
from eventfold.operators.graphs import connected_components, find_roots
from eventfold.operators.joins import join_on, salted_join
from eventfold.plans.spec import USER
from eventfold.storage import materialize, temporary_folder
from eventfold.storage.paths import SharedPath


def persons(log: DataFrame) -> DataFrame:
    """Assign each user a `person_id` using connected components over shared accounts.

    Users are linked only to an account's minimum user ID, so the edge count stays linear even
    for heavily shared accounts.
    """
    with temporary_folder(log.sparkSession, "persons") as temp_dir:
        return _resolve_person_ids(log, temp_dir)


def _resolve_person_ids(log: DataFrame, temp_dir: SharedPath) -> DataFrame:
    logins = materialize(
        filter_events(user_events(log), "login")
        .select(USER, param("accountID", STRING_SLOT).alias("account"))
        .filter(col("account") != "")
        .distinct(),
        temp_dir,
    )
    account_holders = logins.groupBy("account").agg(F.min(USER).alias("holder"))
    edges = salted_join(logins, account_holders, ["account"], "inner")
    components = connected_components(
        edges.select(USER, "holder").toDF("a", "b"), temp_dir
    )

    account_counts = edges.groupBy(USER).agg(
        count_if(col(USER) == col("holder")).alias("n_held")
    )
    members = materialize(
        join_on(
            account_counts, components.withColumnRenamed("node", USER), [USER], "left"
        ).withColumn("component", coalesce("component", USER))
    )
    component_stats = members.groupBy("component").agg(
        F.min(USER).alias("person_id"),
        count("*").alias("n_users"),
        F.sum("n_held").alias("n_accounts"),
    )
    users = user_events(log).select(USER).distinct()
    resolved_users = salted_join(members, component_stats, ["component"], "inner")
    return (
        join_on(users, resolved_users, [USER], "left")
        .select(
            USER,
            coalesce("person_id", USER).alias("person_id"),
            "n_users",
            "n_accounts",
        )
        .fillna({"n_users": 1, "n_accounts": 0})
    )


def referrals(log: DataFrame) -> DataFrame:
    """Return each invited user's first inviter, root referrer, depth and referral tree size."""
    referral_edges = (
        filter_events(log, "invite_accept")
        .withColumn("inviter", param("inviter", STRING_SLOT))
        .filter(col("inviter") != col(USER))
        .groupBy(col(USER).alias("node"))
        .agg(earliest(col("inviter")).alias("parent"))
    )
    with temporary_folder(log.sparkSession, "invitations") as temp_dir:
        chains = find_roots(materialize(referral_edges, temp_dir))
    tree_sizes = (
        chains.filter(isnotnull("root"))
        .groupBy("root")
        .agg(count("*").alias("tree_size"))
    )
    return (
        salted_join(chains, tree_sizes, ["root"], "left")
        .select("node", "parent", "root", "depth", "tree_size")
        .toDF(USER, "inviter", "root_user", "depth", "tree_size")
    )
