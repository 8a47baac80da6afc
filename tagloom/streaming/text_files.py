"""CSV files dropped into a folder, as a stream of numbered lines.

The stream itself carries only the names of new files, and its checkpoint
remembers them.  Each micro-batch then reads its files with the batch reader,
which numbers the lines of large files split by split, so streamed and loaded
files give the same rows, file names and line numbers included.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sinks import add_changes, read_changes
from tagloom.sources import csv_lines
from tagloom.streaming.common import start, write_batch

FILES_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
FILES_PER_BATCH = 1000

TAG_BOARD_SQL = f"""
WITH rated AS ({csv_lines.INGEST_RATING_FILES_SQL}), named AS ({csv_lines.INGEST_TAG_FILES_SQL}),
names AS (SELECT tag_id, arg_max(tag_name, (file_name, line_no)) AS tag_name FROM named GROUP BY tag_id)
SELECT r.tag_id, any_value(n.tag_name) AS tag_name, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating
FROM rated r LEFT JOIN names n ON n.tag_id = r.tag_id GROUP BY r.tag_id
"""


def start_text_files(spark: SparkSession, folder: str, process: Callable[[DataFrame, int], None], checkpoint_path: str,
                     files_per_batch: int = FILES_PER_BATCH, available_now: bool = True):
    """Call ``process(lines, batch_id)`` for the files that arrive in ``folder``.

    ``lines`` has (file_name, line_no, line).  After a stop the last batch may
    come again with the same files and the same ``batch_id``.
    """

    def read(batch: DataFrame, batch_id: int) -> None:
        # At most ``files_per_batch`` names; their special characters are literal.
        # Spark may list files twice beside a name with such characters.
        names = [re.sub(r"([*?{}\[\]\\])", r"\\\1", row["path"]) for row in batch.select("path").distinct().collect()]
        if names:
            process(csv_lines.read_text_lines(batch.sparkSession, names), batch_id)

    files = spark.readStream.format("binaryFile").schema(FILES_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch)).load(folder)
    return start(files.select("path").writeStream.foreachBatch(read), checkpoint_path, available_now)


def start_tag_board(spark: SparkSession, folder: str, out: str, checkpoint_path: str, **options):
    """Keep a board of rated tags from the ``posts-`` and ``tags-`` files in a
    folder; :func:`read_tag_board` shows it.

    Below ``out`` each batch adds its ratings summed per tag and user, its tag
    names, and the lines that could not be read with the reason
    (``quarantine``).  A batch that comes again adds nothing.
    """

    def process(lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        try:
            ratings, names = csv_lines.parse_rating_lines(lines), csv_lines.parse_tag_lines(lines)
            sums = csv_lines.accepted_ratings(ratings).groupBy("tag_id", "user_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
            add_changes(spark, sums, f"{out}/ratings", str(batch_id))
            add_changes(spark, csv_lines.accepted_tags(names), f"{out}/names", str(batch_id))
            write_batch(csv_lines.rejected(ratings).unionByName(csv_lines.rejected(names)), f"{out}/quarantine", batch_id)
        finally:
            lines.unpersist()

    return start_text_files(spark, folder, process, checkpoint_path, **options)


def read_tag_board(spark: SparkSession, out: str) -> DataFrame:
    """(tag_id, tag_name, n_ratings, n_users, mean_rating) of every rated tag.

    The name is that of the last accepted tag line by file name and line, null
    without one, whether it arrived before or after the ratings.
    """
    users = read_changes(spark, f"{out}/ratings").groupBy("tag_id", "user_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    board = users.groupBy("tag_id").agg(
        F.sum("n").alias("n_ratings"), F.count("*").alias("n_users"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )
    names = read_changes(spark, f"{out}/names").groupBy("tag_id").agg(F.max_by("tag_name", F.struct("file_name", "line_no")).alias("tag_name"))
    return board.join(names, "tag_id", "left").select("tag_id", "tag_name", "n_ratings", "n_users", "mean_rating")
