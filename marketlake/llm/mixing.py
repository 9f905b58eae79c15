"""Mix sources to target weights: packed blocks, drawn slots and pseudorandom index permutations.

The words of every source are packed, one document after another, into blocks of fixed length. The
mix is a list of slots, dealt to output shards. Each slot draws its source from the pooled quotas
without replacement, so a shard's source counts are multinomial given the corpus-wide quotas, which
the mix meets exactly. The k-th slot of a source maps through a permutation of that source's block
indices, a new one for every pass over it, and the blocks are joined by index. Everything up to the
blocks' texts works on narrow rows, and nothing depends on partitions or time, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.text_bytes import WORD, corpus_table, stored

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# How often a source, and so each of its documents, may be repeated at most.
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
# Groups a source's documents are numbered in; each is one window partition.
BUCKETS = 4096
# Slots a single row is expanded into at once.
RUN = 65_536
_ROUNDS = 12


def permuted(x: Column, size: Column, *salt: Column, seed: int) -> Column:
    """The image of x (0 <= x < size) under a pseudorandom permutation of 0..size-1 chosen by `salt`.

    Swap-or-not rounds: x and its partner (key - x) mod size trade places or stay, decided by a hash
    of the larger of the two. Each round maps the range onto itself, whatever its size.
    """
    def trade(now: Column, step: Column) -> Column:
        partner = F.pmod(F.xxhash64(F.lit(seed), step, *salt) - now, size)
        stays = F.xxhash64(step, F.lit(seed), *salt, F.greatest(now, partner)).bitwiseAND(1) == 0
        return F.when(stays, now).otherwise(partner)

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), x, trade)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """`source_no`, `source_size` and `target` of each source, from rows of (source, size).

    Sources in code point order, null last, weigh `weights`, repeating, and share the sum of all
    sizes. A target stops at `max_repeats` times its source's size; what it can't take is shared
    among the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*map(F.lit, weights))
    limit = F.col("source_size") * max_repeats
    sources = (sources.withColumn("source_no", number)
               .withColumn("weight", F.get(cycle, F.col("source_no") % len(weights)))
               .withColumn("limit", limit))
    # In order of limit per weight, sources fill up one after another. Words per unit of weight are what
    # the full ones leave, over the weight of the rest; they are highest where the last full source ends.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def _same(left: str, right: str, *columns: str) -> Column:
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return condition


def _blocks(sized: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """(source_no, block, spans): which words of which documents each block of a source holds."""
    rows = (sized.alias("d").join(sources.alias("s"), _same("d", "s", "source"))
            .select("source_no", "doc_id", "text_key", "size",
                    F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(BUCKETS)).alias("bucket"))
            .filter("size > 0"))
    # Offsets in two steps, inside buckets and over bucket totals, so that no task orders a whole source.
    before = Window.unboundedPreceding, -1
    inside = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "text_key").rowsBetween(*before)
    across = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(*before)
    totals = (rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
              .select("source_no", "bucket", F.coalesce(F.sum("words").over(across), F.lit(0)).alias("base")))
    first = F.col("base") + F.coalesce(F.col("inner"), F.lit(0))
    placed = (rows.withColumn("inner", F.sum("size").over(inside)).join(totals, ["source_no", "bucket"])
              .select("source_no", "doc_id", "text_key", "size", first.alias("first")))
    pieces = placed.withColumn("block", F.explode(F.expr(
        f"sequence(first div {block_words}, (first + size - 1) div {block_words})")))
    begin = F.greatest("first", F.col("block") * block_words)
    end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block_words)
    span = F.struct((begin - F.col("block") * block_words).cast("int").alias("at"), "doc_id", "text_key",
                    (begin - F.col("first")).alias("start"), (end - begin).cast("int").alias("n_words"))
    return pieces.groupBy("source_no", "block").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _slots(sources: DataFrame, block_words: int, shard_blocks: int, max_repeats: int, seed: int) -> DataFrame:
    """(slot, shard, source_no, block): the source each slot draws and the block its number maps to."""
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.least(F.round(F.col("target") * blocks / F.col("source_size")).cast("bigint"), blocks * max_repeats)
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    drawn = (sources.filter("source_size > 0").withColumn("blocks", blocks).withColumn("quota", quota)
             .withColumn("pooled", F.coalesce(F.sum("quota").over(upto), F.lit(0)))
             .withColumn("slots", F.sum("quota").over(Window.partitionBy()))
             .filter("quota > 0"))
    runs = (drawn.withColumn("run", F.explode(F.expr(f"sequence(0L, quota - 1, {RUN}L)")))
            .repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "run"))
    rows = runs.withColumn("k", F.explode(F.expr(f"sequence(run, least(run + {RUN}L, quota) - 1)")))
    slot = permuted(F.col("pooled") + F.col("k"), F.col("slots"), seed=seed)
    block = permuted(F.expr("k % blocks"), F.col("blocks"), F.col("source_no"), F.expr("k div blocks"), seed=seed)
    return (rows.select("source_no", block.alias("block"), slot.alias("slot"))
            .withColumn("shard", F.expr(f"slot div {shard_blocks}")))


def sized_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """(doc_id, source, text_key, size) of each row, written once: `size` counts words, null text has none."""
    return stored(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.xxhash64(text_column).alias("text_key"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sized")


def mix_plan(sized: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
             max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """The mix as (shard, slot, source_no, block, spans), each span some words of one document.

    `sized` comes from `sized_documents`, `sources` from `source_targets`. A source without words, or
    with a target below half a block, gets no slot. No block is used more than `max_repeats` times.
    """
    # Slots come out of a few rows, which must not pass for a table small enough to broadcast.
    return (_slots(sources, block_words, shard_blocks, max_repeats, seed).hint("merge")
            .join(_blocks(sized, sources, block_words), ["source_no", "block"])
            .select("shard", "slot", "source_no", "block", "spans"))


def mixed_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """The mixed corpus: (shard, slot, source, n_words, doc_ids, text), a row per packed block.

    Words are runs of anything but ASCII white space, joined by single spaces. Rows that repeat both
    an id and a text are copies, each with its own share. Other columns of `docs` are ignored.
    """
    sized = sized_documents(docs, id_column, text_column, source_column)
    sources = stored(source_targets(sized), "sources")
    uses = (mix_plan(sized, sources).select("shard", "slot", "source_no", F.explode("spans").alias("span"))
            .select("shard", "slot", "source_no", "span.*"))
    use = F.struct("shard", "slot", "source_no", "at", "start", "n_words")
    uses = uses.groupBy("doc_id", "text_key").agg(F.collect_list(use).alias("uses"))
    rows = (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"]))
    # The words are bound once by the outer transform; inlined into the inner one they would be split for every use.
    cut = F.flatten(F.transform(F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))), lambda words: F.transform(
        "uses", lambda u: F.struct(
            u.shard.alias("shard"), u.slot.alias("slot"), u.source_no.alias("source_no"), u["at"].alias("at"),
            u.n_words.alias("n_words"),
            F.array_join(F.slice(words, (u.start + 1).cast("int"), u.n_words), " ").alias("words")))))
    pieces = (rows.alias("d").join(uses.alias("u"), _same("d", "u", "doc_id", "text_key"))
              .select("d.doc_id", F.explode(cut).alias("piece")).select("doc_id", "piece.*"))
    blocks = (pieces.groupBy("shard", "slot", "source_no")
              .agg(F.sum("n_words").alias("n_words"),
                   F.sort_array(F.collect_list(F.struct("at", "doc_id", "words"))).alias("pieces")))
    return (blocks.join(sources.select("source_no", "source"), "source_no")
            .select("shard", "slot", "source", "n_words", F.col("pieces.doc_id").alias("doc_ids"),
                    F.array_join("pieces.words", " ").alias("text")))


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document of a corpus folder the mix takes, and its source's target.

    Rows that repeat an id within a source are one document.
    """
    sized = sized_documents(corpus_table(spark, root, "documents"))
    sources = stored(source_targets(sized), "sources")
    taken = (mix_plan(sized, sources).select("source_no", F.explode("spans").alias("span"))
             .groupBy("source_no", "span.doc_id").agg(F.sum("span.n_words").alias("taken")))
    documents = (sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size")).alias("d")
                 .join(sources.alias("s"), _same("d", "s", "source"))
                 .select("d.source", "doc_id", "size", "source_no", "source_size", "target"))
    return (documents.alias("d").join(taken.alias("t"), _same("d", "t", "source_no", "doc_id"), "left")
            .select("d.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
