"""Removal of lines that repeat, exactly or nearly, an earlier line of the corpus.

Two lines match when the sets of their white-space separated words have a
Jaccard similarity of at least the threshold. A line goes if any earlier line
matches it; documents are ordered by ``doc_id``, lines by position. The search
is an exact set-similarity self-join:

1. Words are ordered by rarity. Two similar sets must then share a word among
   their first few (the prefix), so only prefixes are joined.
2. Set sizes, the position of the shared word and a 64-bit parity signature
   each give an upper bound of the overlap and discard most pairs.
3. The words of the remaining pairs are compared.

Large groups of near copies would pair quadratically. So at a word with many
holders, sets are first compared with its earliest holder only, and those that
found no match are then compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import SPACES, Scratch, let, may_hold, slot_array, stored

#: Slots of the table of word frequencies. More slots keep the rarity of words sharper in a
#: larger corpus; the result does not depend on it.
FREQUENCY_BITS = 20
FREQUENCY_SLOTS = 1 << FREQUENCY_BITS

#: Words that more sets have in their prefixes are searched by way of their earliest holders.
FEW = 256
#: A rank grows by this much with every doubling of a word's count.
RANKS = 2.5

HASH_BITS = 48


def remove_repeated_lines(docs: DataFrame, similarity_percent: int = 80) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, and the counts ``n_lines`` and ``n_removed``.

    Needs the columns ``doc_id`` and ``text``; all others pass through, except
    that given columns named ``n_lines`` or ``n_removed`` are replaced. Lines
    without a word stay. A null text stays null and counts no lines; a text
    whose lines all repeat becomes empty. Rows that repeat both ``doc_id`` and
    ``text`` are one document and get the same result; a null ``doc_id``
    orders first.
    """
    docs = docs.drop("n_lines", "n_removed")
    version = F.xxhash64("text")
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    with Scratch(docs.sparkSession) as scratch:
        removed = stored(_removed_lines(texts, version, similarity_percent, scratch), "removed_lines")
    packed = docs.select(F.struct("*").alias("row"), version.alias("v"))
    same = F.col("row.doc_id").eqNullSafe(F.col("removed_doc")) & (F.col("v") == F.col("removed_version"))
    # texts that surely keep all lines need no shuffle
    changed = may_hold(removed, "removed_version")(F.col("v"))
    joined = packed.where(changed).join(removed, same, "left").select("row", "removed")
    whole = packed.where(~changed).select("row", F.lit(None).cast("array<int>").alias("removed"))
    text = F.col("row.text")
    return joined.unionAll(whole).select(
        *[_without(text, F.col("removed")).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
        F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
    )


def _removed_lines(texts: DataFrame, version: Column, percent: int, scratch: Scratch) -> DataFrame:
    """The positions of all repeated lines, for each document that has any."""
    lines = scratch.stored(_line_sets(texts, version, percent), "line_sets")
    place = F.struct("doc_id", "version", "line_no")
    sets = lines.groupBy("set_id", "n", "odd", "prefix").agg(
        F.min(place).alias("first"), F.count("*").alias("copies")
    )
    sets = scratch.stored(sets, "word_sets")
    matched = _matched_sets(sets, texts, percent, scratch)

    # of a set with an earlier match no line stays, of any other its first
    late = F.col("late").isNotNull()
    repeated = sets.select("set_id", "first", "copies").join(matched.withColumn("late", F.lit(True)), "set_id", "left").where(late | (F.col("copies") > 1))
    kept = F.when(~late, F.col("first"))
    repeated = scratch.stored(repeated.select("set_id", kept.alias("kept")), "repeated_sets")
    again = lines.select("set_id", "doc_id", "version", "line_no").where(may_hold(repeated, "set_id")(F.col("set_id")))
    removed = again.join(repeated, "set_id").where(~F.col("kept").eqNullSafe(place)).groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("removed"))
    return removed.withColumnsRenamed({"doc_id": "removed_doc", "version": "removed_version"})


def _without(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the positions ``removed``."""

    def kept(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(positions, lambda i: F.get(lines, i)), "\n")

    return F.when(removed.isNull(), text).otherwise(let(F.split(text, "\n"), kept))


def _line_words(line: Column) -> Column:
    """The words of a line; only lines with white space other than spaces need the slower pattern."""
    plain = ~F.contains(line, F.lit("\t")) & ~F.contains(line, F.lit("\v")) & ~F.contains(line, F.lit("\f")) & ~F.contains(line, F.lit("\r"))
    return F.array_remove(F.when(plain, F.split(line, " ")).otherwise(F.split(line, SPACES)), "")


def _word_hashes(line: Column) -> Column:
    """The word set of a line, each word as a 64-bit hash."""
    return F.array_distinct(F.transform(_line_words(line), lambda w: F.xxhash64(w)))


def _line_sets(texts: DataFrame, version: Column, percent: int) -> DataFrame:
    """Every line that has a word: where it stands, and its word set's identity, size, signature and prefix."""

    def slot(h: Column) -> Column:
        return F.shiftrightunsigned(h, 64 - FREQUENCY_BITS)

    lines = texts.select("doc_id", version.alias("version"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    seen = (
        lines.select(F.explode(_line_words(F.col("line"))).alias("word"))
        .groupBy(slot(F.xxhash64("word")).alias("slot"))
        .count()
        .select("slot", F.floor(RANKS * F.log2(F.col("count") + 1)).alias("value"))
    )
    # lambdas take constants but no subqueries, so the table goes in as one ASCII character a slot
    ranks = slot_array(texts.sparkSession, seen, FREQUENCY_SLOTS, "int")
    commonness = F.lit(bytearray(ranks.select(F.array_join(F.transform("slots", F.char), "")).first()[0], "ascii"))

    def ranked(h: Column) -> Column:
        rank = F.ascii(F.substring(commonness, slot(h).cast("int") + 1, 1).cast("string"))
        return F.shiftleft(rank.cast("long"), HASH_BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))

    def flip(bits: Column, token: Column) -> Column:
        """Flip the bit that six bits of a word's hash name; a shift of a long heeds only six."""
        return bits.bitwiseXOR(F.call_function("shiftleft", one, F.shiftright(token, 33).cast("int")))

    one = F.lit(1).cast("long")
    # the condition looks at the line, as one on the words would compute them twice
    lines = lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(
        "doc_id", "version", "line_no", F.sort_array(F.transform(_word_hashes(F.col("line")), ranked)).alias("tokens")
    )

    def posting(token: Column) -> Column:
        """A shorter hash, which only lets in more pairs to compare."""
        return token.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")

    n = F.size("tokens")
    prefix = F.slice("tokens", 1, n - F.ceil(n * percent / 100).cast("int") + 1)
    return lines.select(
        "doc_id",
        "version",
        "line_no",
        F.xxhash64("tokens").alias("set_id"),
        n.alias("n"),
        F.aggregate("tokens", F.lit(0).cast("long"), flip).alias("odd"),
        F.transform(prefix, posting).alias("prefix"),
    )


def _matched_sets(sets: DataFrame, texts: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``set_id`` of every word set that is similar to one that occurs earlier."""
    postings = sets.select("set_id", "n", "odd", F.col("first.doc_id").alias("doc"), F.posexplode("prefix").alias("at", "token"))
    # a word that only one set holds finds nothing
    shared = scratch.stored(postings.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1"), "shared_words")
    crowded = shared.where(F.col("holders") > FEW).select("token")
    postings = postings.where(may_hold(shared.select(F.xxhash64("token").alias("word")), "word")(F.xxhash64("token")))
    few = postings.drop("doc").join(crowded, "token", "left_anti")
    many = scratch.stored(postings.join(crowded, "token"), "crowded_sets")
    earliest = many.groupBy("token").agg(F.min("doc").alias("earliest"))
    heads = many.join(earliest, "token").where(F.col("doc").eqNullSafe(F.col("earliest"))).drop("earliest")
    with Scratch(sets.sparkSession) as first:
        pairs = _candidates(few, few, percent).unionAll(_candidates(many, heads, percent)).distinct()
        matched = scratch.stored(_similar(pairs, sets, texts, percent, first), "matched_sets")
    if many.isEmpty():
        return matched
    rest = many.join(matched, "set_id", "left_anti")
    with Scratch(sets.sparkSession) as second:
        found = _similar(_candidates(rest, many, percent).distinct(), sets, texts, percent, second)
        return scratch.stored(matched.unionAll(found).distinct(), "all_matched_sets")


def _candidates(one: DataFrame, two: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a prefix word and whose overlap may suffice by size, position and signature."""
    a, b = one.alias("a"), two.alias("b")
    total = F.col("a.n") + F.col("b.n")
    needed = F.ceil(total * percent / (100 + percent) - 1e-9)
    # at the first shared word, neither set has more words left than these
    left = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    differing = F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd")))
    close = (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.set_id") < F.col("b.set_id") if one is two else F.col("a.set_id") != F.col("b.set_id"))
        & (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
        & (left >= needed)
        & (total - differing >= 2 * needed)
    )
    return a.join(b, close).select(F.least("a.set_id", "b.set_id").alias("one"), F.greatest("a.set_id", "b.set_id").alias("two"))


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``set_id`` of the later one of each pair whose lines are as similar as asked, comparing their words."""
    pairs = scratch.stored(pairs, "candidate_pairs")
    paired = pairs.select(F.explode(F.array("one", "two")).alias("set_id")).distinct()
    # of each set, only the line at its first place is read again
    spot = F.xxhash64("first.doc_id", "first.version", "first.line_no").alias("spot")
    wanted = scratch.stored(sets.select("set_id", "first", spot).join(paired, "set_id", "left_semi"), "candidate_lines")
    lines = texts.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("line", F.xxhash64("doc_id", "version", "line_no").alias("spot")).where(may_hold(wanted, "spot")(F.col("spot")))
    found = wanted.join(lines, "spot").select("set_id", "first", _word_hashes(F.col("line")).alias("words"))
    found = scratch.stored(found, "compared_lines")
    common = F.size(F.array_intersect("a.words", "b.words"))
    alike = common * 100 >= (F.size("a.words") + F.size("b.words") - common) * percent
    later = F.when(F.col("a.first") > F.col("b.first"), F.col("one")).otherwise(F.col("two"))
    both = pairs.join(found.alias("a"), F.col("one") == F.col("a.set_id")).join(found.alias("b"), F.col("two") == F.col("b.set_id"))
    return both.where(alike).select(later.alias("set_id")).distinct()
