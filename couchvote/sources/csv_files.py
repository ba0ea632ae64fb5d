"""Schemas and I/O helpers for the three CSV formats: ratings, catalog and user-to-group mapping.

Files are UTF-8 with one header line. Fields are double-quoted where needed, with inner quotes
doubled. Backslashes and leading or trailing whitespace are treated literally.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.defaults import RATING_SCALE
from couchvote.sources.folders import RevisionFolder

DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INTEGER_PATTERN = "[0-9]{1,18}"
_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


@dataclass(frozen=True)
class Field:
    """A CSV column. ``pattern``, ``bounds`` and ``required`` are validated during ingestion."""

    header: str
    name: str
    type: str
    pattern: str | None = None
    bounds: tuple[float, float] | None = None
    required: bool = True


@dataclass(frozen=True)
class Layout:
    """The schema of one CSV file type, with columns in write order."""

    kind: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_USER = Field("userId", "user_id", "bigint", _INTEGER_PATTERN)
_MOVIE = Field("movieId", "movie_id", "bigint", _INTEGER_PATTERN)
_GROUP = Field("groupId", "group_id", "bigint", _INTEGER_PATTERN)
_RATING = Field("rating", "rating", "double", _DECIMAL_PATTERN, bounds=RATING_SCALE)
_TIME = Field("timestamp", "rated_at", "bigint", _INTEGER_PATTERN, required=False)
_TITLE = Field("title", "title", "string")
_GENRES = Field("genres", "genres", "string", required=False)
_POSITION = Field("memberPos", "member_pos", "int", required=False)

RATINGS = Layout("ratings", (_USER, _MOVIE, _RATING, _TIME))
MOVIES = Layout("movies", (_MOVIE, _TITLE, _GENRES))
MAPPING = Layout("mapping", (_USER, _GROUP))
ORDERED_MAPPING = Layout("mapping", (_USER, _GROUP, _POSITION))


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the latest revision's path for a ``write_csv`` output, otherwise ``path`` itself."""
    latest = RevisionFolder(spark, path).latest()
    return latest.path if latest else path


def write_csv(df: DataFrame, path: str, layout: Layout) -> str:
    """Replace the files at ``path`` with a new revision and return that revision's directory."""
    renamed = df.select(
        [F.col(field.name).alias(field.header) for field in layout.fields]
    )
    writer = renamed.write.options(header=True, encoding="UTF-8", **DIALECT)
    folder = RevisionFolder(df.sparkSession, path)
    return folder.commit(layout.kind, lambda revision: writer.csv(revision.path)).path
