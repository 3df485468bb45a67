"""Database-user provisioning plans: missing users, their privilege rows,
certificate credentials and the registry rows to insert.

No statement is executed and no password is handled: the privilege
matrix is data, joined (a fixed table of about a hundred
rows) onto the users that need it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, lit_ts, tag_value
from fleetlens.schemas import K
from fleetlens.sources import user_request_rejects, user_requests

# Privileges that write or change objects; a read-only user should hold none.
WRITE_PRIVILEGES = ("INSERT", "UPDATE", "DELETE", "CREATE", "DROP", "ALL")
# Credentials whose description contains this word (any case) are ignored.
DEPRECATED_WORD = "deprecated"
CERT_CREDENTIAL_TYPE = "user_cert"
# Length of the suffix dropped from a credential id to form its link name.
CREDENTIAL_SUFFIX_LENGTH = 7

_DML = ("SELECT", "INSERT", "UPDATE", "DELETE")

# Privilege matrix per user type: scope -> privileges. Scopes are the
# database, existing tables, role options, and default privileges for new
# tables, sequences, schemas, types and functions.
_MATRIX = {
    "app": {
        "role": ("LOGIN", "SQLLOGIN", "VIEWACTIVITY", "CANCELQUERY", "VIEWACTIVITYREDACTED"),
        "database": ("CONNECT",),
        "table": _DML,
        "default:tables": ("CREATE", "DROP") + _DML,
        "default:sequences": ("CREATE", "DROP") + _DML + ("USAGE",),
        "default:schemas": ("CREATE", "USAGE"),
        "default:types": ("USAGE",),
        "default:functions": ("EXECUTE",),
    },
    "dba": {
        "role": ("LOGIN", "SQLLOGIN", "VIEWACTIVITY", "VIEWACTIVITYREDACTED"),
        "database": ("CREATE", "DROP", "CONNECT", "ZONECONFIG"),
        "table": ("CREATE", "DROP") + _DML,
        "default:tables": ("ALL",),
        "default:sequences": ("ALL",),
        "default:schemas": ("ALL",),
        "default:types": ("ALL",),
        "default:functions": ("EXECUTE",),
    },
    "readonly": {
        "role": ("LOGIN", "SQLLOGIN", "VIEWACTIVITY", "VIEWACTIVITYREDACTED"),
        "database": ("CONNECT",),
        "table": _DML,
        "default:tables": ("CREATE", "DROP") + _DML,
        "default:sequences": ("CREATE", "DROP") + _DML,
        "default:types": ("USAGE",),
        "default:functions": ("EXECUTE",),
    },
    "analytics_exporter": {
        "role": ("LOGIN", "SQLLOGIN", "CONTROLCHANGEFEED", "CONTROLJOB"),
        "database": ("CONNECT", "ZONECONFIG"),
        "table": ("SELECT",),
        "default:tables": ("SELECT", "ZONECONFIG"),
        "default:sequences": ("SELECT",),
        "default:schemas": ("USAGE",),
        "default:types": ("USAGE",),
    },
    "mode": {
        "role": ("LOGIN", "VIEWACTIVITYREDACTED"),
        "database": ("CONNECT", "ZONECONFIG"),
        "table": ("SELECT",),
        "default:tables": ("SELECT", "ZONECONFIG"),
        "default:sequences": ("SELECT",),
        "default:schemas": ("USAGE",),
        "default:types": ("USAGE",),
    },
    "ui": {
        "role": ("LOGIN", "VIEWACTIVITYREDACTED"),
        "database": ("CONNECT", "ZONECONFIG"),
        "table": ("SELECT",),
        "default:tables": ("SELECT", "ZONECONFIG"),
        "default:sequences": ("SELECT",),
        "default:schemas": ("USAGE",),
        "default:types": ("USAGE",),
    },
}


def policy_rows() -> list[tuple[str, str, str, bool]]:
    """The default matrix as ``(user_type, scope, privilege, is_default)`` rows."""
    rows = []
    for user_type, scopes in _MATRIX.items():
        for scope, privileges in scopes.items():
            is_default = scope.startswith("default:")
            name = scope.split(":", 1)[1] if is_default else scope
            rows.extend((user_type, name, p, is_default) for p in privileges)
    return rows


def default_policy(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(policy_rows(), "user_type string, scope string, privilege string, is_default boolean")


def default_account() -> F.Column:
    return F.concat(F.lit("fleet-"), F.col("deployment_env"))


def missing_users(requests: DataFrame, registry: DataFrame, account: str | None = None) -> DataFrame:
    """Requests with no registry row on cluster, account, database and role."""
    acct = F.lit(account) if account else default_account()
    reqs = requests.withColumn("account", acct)
    reg = (registry.groupBy(*K, "account", "role_name")
           .agg(F.min("database_name").alias("_reg_db"), F.collect_set("database_name").alias("_reg_dbs")))
    j = reqs.join(reg, on=K + ["account", "role_name"], how="left")
    registered_here = F.coalesce(F.array_contains("_reg_dbs", F.col("database_name")), F.lit(False))
    return (j.filter(~registered_here)
            .select(*K, "account", "user_type", "database_name", "role_name",
                    F.col("_reg_db").isNotNull().alias("key_conflict")))


def role_grants(missing: DataFrame, policy: DataFrame) -> DataFrame:
    """Privilege rows per missing user; flags writes granted to read-only users."""
    users = missing.filter(~F.col("key_conflict"))
    return (users.join(policy.distinct(), on="user_type")
            .select(*K, "role_name", "database_name", "user_type", "scope", "privilege", "is_default",
                    ((F.col("user_type") == "readonly") & F.col("privilege").isin(list(WRITE_PRIVILEGES)))
                    .alias("write_on_readonly")))


def credential_lookup(missing: DataFrame, credential_tags: DataFrame) -> DataFrame:
    """Lowest non-deprecated certificate credential tagged for each read-only user."""
    users = (missing.filter((F.col("user_type") == "readonly") & ~F.col("key_conflict"))
             .select(*K, "role_name").distinct())
    creds = (credential_tags
             .filter(~F.lower(F.col("description")).contains(DEPRECATED_WORD))
             .filter(tag_value("tags", "cred_type") == CERT_CREDENTIAL_TYPE)
             .select("credential_id",
                     tag_value("tags", "db_cluster").alias("cluster_name"),
                     tag_value("tags", "deployment_env").alias("deployment_env"),
                     tag_value("tags", "client").alias("role_name")))
    found = (users.join(creds, on=["cluster_name", "deployment_env", "role_name"], how="left")
             .groupBy(*K, "role_name").agg(F.min("credential_id").alias("credential_id")))
    link = F.expr(f"substring(credential_id, 1, length(credential_id) - {CREDENTIAL_SUFFIX_LENGTH})")
    return found.select(*K, "role_name", "credential_id",
                        F.when(F.col("credential_id").isNotNull(), link).alias("credential_link"))


def register_users(registry: DataFrame, missing: DataFrame, credentials: DataFrame, as_of=AS_OF) -> DataFrame:
    """The registry with one new row per insertable missing user (``is_new``)."""
    new = missing.filter(~F.col("key_conflict"))
    links = credentials.select(*K, "role_name", "credential_link")
    url = F.concat(F.lit("https://"), F.col("region"), F.lit(".console.example.invalid/secrets/secret?name="),
                   F.col("credential_link"), F.lit("&region="), F.col("region"))
    stamp = lit_ts(as_of) if isinstance(as_of, dt.datetime) else F.col(as_of)
    rows = (new.join(links, on=K + ["role_name"], how="left")
            .select(*K, "account", "database_name", "role_name",
                    F.when((F.col("user_type") == "readonly") & F.col("credential_link").isNotNull(), url)
                    .alias("certificate_path"),
                    stamp.alias("created_at"), stamp.alias("updated_at"), F.lit(True).alias("is_new")))
    old = registry.select(*K, "account", "database_name", "role_name", "certificate_path",
                          "created_at", "updated_at", F.lit(False).alias("is_new"))
    return old.unionByName(rows)


def access_review(text_captures: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare registered database users with the access manifests, one finding each.

    A user that no manifest names is only ``unrequested`` when the cluster's
    manifest could be read and no rejected line mentions the role; otherwise
    the case is ``unclear``, so a mistyped line never marks a user for removal.
    """
    user = [*K, "account", "role_name"]
    requested = user_requests(text_captures).select(
        *K, default_account().alias("account"), "role_name", "user_type", F.col("database_name").alias("requested_database"))
    registered = registry.dropDuplicates(user).select(
        *user, F.col("database_name").alias("registered_database"), "certificate_path", F.lit(True).alias("registered"))
    readable = (text_captures.filter((F.col("source") == "user_manifest") & F.col("stdout").isNotNull())
                .select(F.col("object_key").alias("cluster_name"), "deployment_env", "region").distinct()
                .withColumn("readable", F.lit(True)))
    trimmed = F.transform(F.split("line", ":"), lambda part: F.regexp_replace(part, r"^\s+|\s+$", ""))
    mentions = user_request_rejects(text_captures).select(
        "object_key", "deployment_env", "region", F.explode(trimmed).alias("role_name")).distinct()
    mentioned = (registered.select(*K, "role_name").distinct().join(mentions, on=["deployment_env", "region", "role_name"])
                 .filter((F.col("object_key") == F.col("cluster_name"))
                         | F.col("object_key").startswith(F.concat("cluster_name", F.lit("_"))))
                 .select(*K, "role_name").distinct().withColumn("mentioned", F.lit(True)))
    both = (requested.join(registered, on=user, how="full").join(readable, on=K, how="left")
            .join(mentioned, on=[*K, "role_name"], how="left"))
    unclear = (F.col("account") != default_account()) | F.col("readable").isNull() | F.col("mentioned").isNotNull()
    finding = (F.when(F.col("registered").isNull(), "missing")
               .when(F.col("user_type").isNull(), F.when(unclear, "unclear").otherwise("unrequested"))
               .when(F.col("requested_database") != F.col("registered_database"), "other_database")
               .when((F.col("user_type") == "readonly") & F.col("certificate_path").isNull(), "no_certificate")
               .otherwise("ok"))
    return both.select(*user, "requested_database", "registered_database", finding.alias("finding"))
