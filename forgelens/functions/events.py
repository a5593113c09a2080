"""Column expressions for flat events. Type matching is sensitive to case, spaces and accents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelens.schema import UNKNOWN_ID

# Event types as they appear in the archive. Not exhaustive: only those used in reports are listed.
CREATE = "CreateEvent"
DELETE = "DeleteEvent"
FORK = "ForkEvent"
PULL_REQUEST = "PullRequestEvent"
PUSH = "PushEvent"
STAR = "WatchEvent"


def is_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types."""
    return F.col("type").isin(*event_types)


def is_push() -> Column:
    """Check whether the event is a push, with or without commits."""
    return is_type(PUSH)


def is_commit_push() -> Column:
    """Check whether the event is a push with at least one commit."""
    return is_push() & (F.col("commit_amount") > 0)


def is_repo_creation() -> Column:
    """Check whether the event creates a repository rather than a branch or a tag."""
    return is_type(CREATE) & (F.col("ref_type") == "repository")


def has_actor() -> Column:
    """Check whether the event has a known actor id."""
    return F.col("actor_id") != UNKNOWN_ID


def has_repo() -> Column:
    """Check whether the event has a known repository id."""
    return F.col("repo_id") != UNKNOWN_ID


def pushed_commits() -> Column:
    """Return the commit count for a push, and 0 for any other event even if it lists commits."""
    return F.when(is_push(), F.col("commit_amount")).otherwise(0)
