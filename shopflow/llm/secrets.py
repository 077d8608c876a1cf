"""Credentials in texts, told apart from examples by who uses them.

A key that stands in one owner's texts alone is likely to open something. The
same key in the texts of many owners was copied from a manual. So the values
found by patterns are hashed, and each hash is counted over the whole corpus
by distinct owners and repositories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.joins import small_side
from shopflow.session import written
from shopflow.sources.tables import table_path

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "live", "example"]
MIN_VALUE = 8            # shorter assigned values are no secrets
BLOCK_CHARS = 1024       # texts are masked in blocks of so many characters
EXAMPLE_OWNERS = 5       # a value that so many owners and repositories share is an example


def _matches(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """All matches in order, each with its distance from the end of the one before.

    Splitting at the pattern gives the stretches between matches. The value's
    hash is null where it is too short for a secret.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))
    each = F.transform(found, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), (x["gap"] + x["size"]).alias("step"), x["size"].alias("size"),
        F.length(x["value"]).alias("value_size"),
        F.when(F.length(x["value"]) >= MIN_VALUE, F.sha2(x["value"], 256)).alias("hash")))
    none = F.array().cast("array<struct<kind:int,place:int,step:int,size:int,value_size:int,hash:string>>")
    return F.when(text.rlike(pattern), F.filter(each, lambda m: m["size"].isNotNull())).otherwise(none)


def _example_hashes(found: DataFrame, example_owners: int) -> DataFrame:
    """Hashes of the values that many owners and many repositories hold."""
    held = found.select("owner", "repository", F.explode("matches.hash").alias("example")).filter("example IS NOT NULL")
    shared = held.groupBy("example").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    return shared.filter(F.least("owners", "repositories") >= example_owners).select("example")


def find_secrets(docs: DataFrame, carry: list[str] | None = None, text_col: str = "text",
                 owner_col: str = "source", repository_col: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Find credentials in every text and mark each as live or as an example.

    Returns one row per input row: ``row``, a struct of the ``carry`` columns
    (default all), ``base``, the pattern matches (assigned passwords and
    tokens, access keys, long hex strings), and ``values``, the credential
    inside each match once, of kind live, or example where at least
    ``example_owners`` owners and as many repositories hold the same value.
    ``after`` is where the values before it end.

    Null and empty texts have no spans. A null owner or repository counts as
    none, so such values stay live. Repeated rows are marked alike, an empty
    table gives an empty result, and clashing names are safe inside ``row``.
    """
    rows = docs.select(F.struct(*(docs[c] for c in carry or docs.columns)).alias("row"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"))
    matches = F.concat(_matches(F.col("text"), ASSIGN, 0, value_group=2), _matches(F.col("text"), ACCESS, 1),
                       _matches(F.col("text"), HEX, 2))
    found = written(rows.select(F.monotonically_increasing_id().alias("n"), "row", "owner", "repository",
                                matches.alias("matches")), "secret_matches")
    examples = small_side(written(_example_hashes(found, example_owners), "example_hashes"))

    # Running sums over a text's matches give their positions.
    one_kind = Window.partitionBy("n", "kind").orderBy("place")
    by_value = Window.partitionBy("n").orderBy("value_start", "end", "kind")
    spans = (found.select("n", F.inline("matches")).repartition("n")
             .withColumn("end", F.sum("step").over(one_kind).cast("int")).filter("hash IS NOT NULL")
             .withColumns({"start": F.col("end") - F.col("size"), "value_start": F.col("end") - F.col("value_size")})
             .join(examples, F.col("hash") == F.col("example"), "left"))
    after = F.max("end").over(by_value.rowsBetween(Window.unboundedPreceding, -1))
    again = (F.lag("value_start").over(by_value) == F.col("value_start")) & (F.lag("end").over(by_value) == F.col("end"))
    value = F.struct(F.col("value_start").alias("start"), F.when(F.col("example").isNull(), 3).otherwise(4).alias("kind"),
                     "end", F.coalesce("after", F.lit(0)).alias("after"))
    marked = spans.withColumns({"after": after, "again": F.coalesce(again, F.lit(False))}).groupBy("n").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("base"),
        F.array_sort(F.collect_list(F.when(~F.col("again"), value))).alias("values"))

    has_some = F.exists("matches", lambda m: m["hash"].isNotNull())
    none = [F.array().cast(marked.schema[c].dataType).alias(c) for c in ("base", "values")]
    return found.filter(has_some).join(marked, "n").select("row", "base", "values").unionByName(
        found.filter(~has_some).select("row", *none))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_values(text: Column, values: Column) -> Column:
    """The text with each credential replaced by [secret], or [example] if widely shared.

    The text is cut into blocks first, as looking up a position in a long text
    means reading it up to there. A value that overlaps the one before shares
    its mask.
    """
    def masked(blocks: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first = (start / BLOCK_CHARS).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, (end / BLOCK_CHARS).cast("int") - first + 1), "")
            return F.substring(near, start - first * BLOCK_CHARS + 1, end - start)

        pieces = F.transform(values, lambda v: F.when(v["start"] < v["after"], F.lit("")).otherwise(
            F.concat(part(v["after"], v["start"]), F.when(v["kind"] == 4, "[example]").otherwise("[secret]"))))
        last = F.coalesce(F.array_max(F.transform(values, lambda v: v["end"])), F.lit(0))
        return F.concat(F.array_join(pieces, ""), part(last, F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.get(F.transform(F.array(blocks), masked), F.lit(0))       # so that blocks are cut once


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with all credentials masked in their texts; n_chars follows the new text."""
    found = find_secrets(docs)
    changed = F.size("values") > 0
    text = F.when(changed, mask_values(F.col("row.text"), F.col("values"))).otherwise(F.col("row.text"))
    new = {"text": text, "n_chars": F.when(changed, F.length(text).cast("long")).otherwise(F.col("row.n_chars"))
           if "n_chars" in docs.columns else None}
    return found.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, a digest of the matches, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = find_secrets(docs, carry=["doc_id"])

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    def plain(spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))

    return found.select(
        "row.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat(plain("base"), plain("values")))).alias("spans"))
