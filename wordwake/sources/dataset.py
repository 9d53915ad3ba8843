"""A folder of Parquet tables, each stored as a file or subfolder named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wordwake.operators.counts import StopList, parse_word_list
from wordwake.operators.keywords import (
    distinct_words,
    active_entries,
    explode_requests,
    with_ending_reset,
)
from wordwake.sources import schemas
from wordwake.sources.files import Folder
from wordwake.sources.registry import KeywordRegistry
from wordwake.sources.topics import FolderTopic
from wordwake.workspace import new_folder

TABLE_SCHEMAS = {
    "flat_posts": schemas.FLAT_POSTS,
    "feed_messages": schemas.MESSAGES,
    "archived_posts": schemas.ARCHIVED_POSTS,
    "keyword_requests": schemas.KEYWORD_REQUESTS,
    "keyword_resets": schemas.KEYWORD_RESETS,
    "stop_lines": schemas.STOP_LINES,
    "feed_boxes": schemas.FEED_BOXES,
    "stored_queries": schemas.STORED_QUERIES,
    "stored_connections": schemas.STORED_CONNECTIONS,
    "stored_places": schemas.STORED_PLACES,
    "multilingual_posts": schemas.MULTILINGUAL_POSTS,
    "multilingual_keywords": schemas.MULTILINGUAL_KEYWORDS,
}
_CONTROL_TABLES = {"keyword_requests", "keyword_resets", "stop_lines", "feed_boxes"}

_MIN_BYTES_PER_TASK = 2**17


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in a dataset folder and the keyword sets derived from them."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table. Small control tables are coalesced to one partition to avoid a shuffle when grouping."""
        folder = Folder(self.spark, self.folder)
        name = f"{table}.parquet"
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(folder / name)
        if table in _CONTROL_TABLES and folder.size(name) <= _MIN_BYTES_PER_TASK:
            return df.coalesce(1)
        return df

    def as_topic(self, table: str) -> FolderTopic:
        """Expose a table as a source topic."""
        return FolderTopic(
            f"{self.folder}/{table}.parquet", TABLE_SCHEMAS[table], "parquet"
        )

    def registry(self) -> KeywordRegistry:
        """Create a registry in the shared folder and load all requests and resets into it."""
        registry = KeywordRegistry(self.spark, new_folder(self.spark, "registry"))
        registry.reset(self["keyword_resets"])
        registry.register(self["keyword_requests"])
        return registry

    def keywords(self) -> DataFrame:
        """Return the distinct words across all requests."""
        return distinct_words(explode_requests(self["keyword_requests"]))

    def typed_keywords(self) -> DataFrame:
        """Return the distinct words across all user-entered requests."""
        return distinct_words(
            explode_requests(self["keyword_requests"]).filter("typed")
        )

    def entries(self) -> DataFrame:
        """Return one row per word of each request, with the reset that ``ended`` it."""
        return with_ending_reset(
            explode_requests(self["keyword_requests"]), self["keyword_resets"]
        )

    def seeds(self) -> DataFrame:
        """Return the distinct words entered by users since the last reset."""
        return distinct_words(active_entries(self.entries()).filter("typed"))

    def stop_list(self) -> StopList:
        """Return the dataset's stop words."""
        return StopList(parse_word_list(self["stop_lines"]))
