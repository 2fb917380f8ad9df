"""Word jobs over broker messages of the ``words`` topic and member text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.functions.sql import register_split_words
from lumberyard.operators import keyed as ops
from lumberyard.operators import messages as msg
from lumberyard.operators import phrases
from lumberyard.session import new_run_dir
from lumberyard.sources.tables import read_table

WORDS_TOPIC = "words"
# Delimiter of split_words: one or more spaces or tabs.
BLANK_RUN = "[ \t]+"


def words_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "broker_messages").where(F.col("topic") == WORDS_TOPIC)


def word_count_frame(messages: DataFrame) -> DataFrame:
    return ops.token_count(messages, "value", " ", "word")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all ``words`` message values."""
    return word_count_frame(words_messages(spark, data_dir))


def comma_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each comma-separated token over member lines."""
    return ops.token_count(read_table(spark, data_dir, "member_lines"), "line", ",", "token")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each ``words`` message through the SQL table function ``split_words``."""
    register_split_words(spark)
    view = "words_messages"
    words_messages(spark, data_dir).where(F.col("value").isNotNull()) \
        .createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT m.partition, m.offset, s.pos, s.world FROM {view} m, "
        f"LATERAL split_words(m.value, :pattern) s", args={"pattern": BLANK_RUN})


def pick_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and third space-separated tokens of each ``words`` message."""
    msgs = words_messages(spark, data_dir).where(F.col("value").isNotNull())
    return ops.pick_tokens(msgs, "value", [0, 2], ["partition", "offset"])


def substring_search(spark: SparkSession, data_dir: str, query: str = "Hello") -> DataFrame:
    """Messages of any topic whose value contains ``query`` (case-sensitive)."""
    return (read_table(spark, data_dir, "broker_messages")
            .where(F.col("value").contains(query))
            .select("topic", "partition", "offset", "key", "value", "timestamp"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-word phrases that make up at least a thousandth of all messages' phrases."""
    return phrases.frequent_phrases(words_messages(spark, data_dir), "value")


def message_publish(spark: SparkSession, data_dir: str, topic: str = "word_counts",
                    bootstrap_servers: str | None = None) -> DataFrame:
    """Word counts published as broker records (``key = word``, ``value = word:count``).

    With ``bootstrap_servers`` the records go to Kafka; otherwise to Parquet files of
    the same schema below the work folder.  Returns the records as written."""
    records = msg.publish_records(word_count(spark, data_dir), topic)
    if bootstrap_servers:
        (records.drop("partition").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        return records
    out = new_run_dir(spark, "published")
    records.write.mode("errorifexists").parquet(out)
    return spark.read.schema("topic string, key string, value string, partition int").parquet(out)


def _duck_split(text: str, delim_re: str, delim_lit: str) -> str:
    """DuckDB form of the split rule: trailing empty pieces dropped, '' kept as one."""
    stripped = f"regexp_replace({text}, '({delim_re})+$', '')"
    return (f"CASE WHEN {text} IS NULL THEN NULL WHEN {text} = '' THEN [''] "
            f"WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({stripped}, '{delim_lit}') END")


# DuckDB statements of the same results, used by the tests (tables as views by name).
WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest({_duck_split('value', ' ', ' ')}) AS word
  FROM broker_messages WHERE topic = 'words') GROUP BY word
"""

COMMA_TOKEN_COUNT_SQL = f"""
SELECT token, count(*) AS count FROM (
  SELECT unnest({_duck_split('line', ',', ',')}) AS token FROM member_lines) GROUP BY token
"""

PICK_TOKENS_SQL = f"""
WITH p AS (SELECT partition, "offset", {_duck_split('value', ' ', ' ')} AS parts
           FROM broker_messages WHERE topic = 'words' AND value IS NOT NULL)
SELECT partition, "offset", 0 AS pos, parts[1] AS token FROM p WHERE len(parts) >= 1
UNION ALL
SELECT partition, "offset", 2 AS pos, parts[3] AS token FROM p WHERE len(parts) >= 3
"""

SPLIT_WORDS_SQL = """
WITH p AS (
  SELECT partition, "offset",
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '[ \t]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(value, '[ \t]+$', ''), '[ \t]+') END AS parts
  FROM broker_messages WHERE topic = 'words' AND value IS NOT NULL)
SELECT partition, "offset", CAST(i - 1 AS INTEGER) AS pos, parts[i] AS world
FROM p, range(1, len(parts) + 1) t(i)
"""

SUBSTRING_SEARCH_SQL = """
SELECT topic, partition, "offset", key, value, "timestamp" FROM broker_messages
WHERE contains(value, 'Hello')
"""

MESSAGE_PUBLISH_SQL = f"""
SELECT 'word_counts' AS topic, word AS key, word || ':' || CAST(count AS VARCHAR) AS value,
       CAST(NULL AS INTEGER) AS partition
FROM ({WORD_COUNT_SQL})
"""

FREQUENT_PHRASES_SQL = r"""
WITH w AS (SELECT regexp_extract_all(value, '[^ \t]+') AS w FROM broker_messages WHERE topic = 'words'),
p AS (SELECT unnest(list_transform(range(1, len(w) - 1), lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS phrase
      FROM w WHERE len(w) >= 3)
SELECT phrase, count(*) AS count, count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY 1 HAVING count(*) * 1000 >= (SELECT count(*) FROM p)
"""
