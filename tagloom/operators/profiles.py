"""Account profiles: required-field checks and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_ERROR_SQL = """
CASE WHEN username IS NULL OR length(username) = 0 THEN 'username.empty'
     WHEN email IS NULL OR length(email) = 0 THEN 'email.empty' END
"""

VALIDATE_PROFILES_SQL = f"SELECT username, email, profilePicUrl, {PROFILE_ERROR_SQL} AS error FROM profiles"


def validate_profiles(profiles: DataFrame) -> DataFrame:
    """Tag each profile with its first error code, or null when valid.

    Only emptiness is checked: white space alone is content and passes.
    """
    error = (
        F.when(F.col("username").isNull() | (F.length("username") == 0), "username.empty")
        .when(F.col("email").isNull() | (F.length("email") == 0), "email.empty")
    )
    return profiles.select("username", "email", "profilePicUrl", error.alias("error"))


SERVE_PROFILES_JSON_SQL = f"""
SELECT json_object('username', username, 'email', email, 'profilePicUrl', profilePicUrl)::VARCHAR AS json
FROM profiles WHERE ({PROFILE_ERROR_SQL}) IS NULL
"""


def profiles_json(validated: DataFrame) -> DataFrame:
    """Valid profiles as JSON text, keys in order and a null picture kept."""
    obj = F.struct("username", "email", "profilePicUrl")
    return validated.where(F.col("error").isNull()).select(
        F.to_json(obj, {"ignoreNullFields": "false"}).alias("json")
    )
