"""Finding credentials in text, and telling live-looking ones from copied examples.

Assignments to secret-like names, access key ids, long hexadecimal strings and
other strings that mix letters and digits like a generated token are found by
patterns. An example in a tutorial looks the same as a key in use. What
separates them is who has them: examples are copied by many; a live credential
belongs to one owner. So the secrets of all spans are counted over the whole
corpus by distinct repositories and owners, and each span says whether its
secret is widely copied. Copies of a whole text don't make its secrets so, nor
do copies that differ in punctuation, spaces or case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored


@dataclass(frozen=True)
class Kind:
    """A kind of match: its pattern, the group that is the secret (0 for the whole match), and the secret's least length."""

    name: str
    pattern: str
    least: int
    group: int = 0


#: In the order in which matches that start together are listed.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Kind("access", r"AKIA[A-Z0-9]+", 16),
    Kind("hex", r"[0-9a-f]{32,}", 32),
)
#: Strings of 20 or more characters with an upper-case and a lower-case letter and two digits.
CANDIDATE = Kind("generated", r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])(?=(?:[A-Za-z+/_=-]*+[0-9]){2})[A-Za-z0-9+/_=-]{20,}", 20)
#: Owners, and repositories, that may share a live credential, such as two teams of one company.
SHARING = 2

_SPAN = "struct<start:bigint,`rank`:int,kind:string,`end`:bigint,value:string,secret:string>"


def _matches(text: Column, kind: Kind, rank: int) -> Column:
    """The spans of a kind's leftmost matches, in code points, with the matched string.

    Splitting at the matches gives the stretches between them; their lengths
    and those of the matches add up to the positions.
    """
    # a match of the second group ends where the whole match ends
    found = F.regexp_extract_all(text, F.lit(f"({kind.pattern})"), F.lit(1))
    between = F.split(text, kind.pattern)
    lengths = F.zip_with(between, found, lambda b, m: F.struct(F.length(b).alias("gap"), F.coalesce(m, F.lit("")).alias("value")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(None).cast(f"array<{_SPAN}>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + F.length(piece["value"])
        secret = F.regexp_extract(piece["value"], kind.pattern, kind.group)
        long_enough = F.length(secret) >= kind.least
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"), piece["value"].alias("value"), F.sha2(secret, 256).alias("secret")
        )
        spans = F.when(long_enough, F.concat(F.coalesce(state["spans"], F.array().cast(f"array<{_SPAN}>")), F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    spans = F.coalesce(F.aggregate(lengths, start, add, lambda s: s["spans"]), none)
    return F.when(text.rlike(kind.pattern), spans).otherwise(none)


def _copied(seen: DataFrame) -> DataFrame:
    """Each ``secret`` that more owners and repositories have than would share a live credential.

    ``seen`` has ``secret``, ``content`` (a digest of the text), ``owner`` and
    ``repository``. However many have a text, it counts for one of them.
    """
    texts = seen.groupBy("secret", "content").agg(F.min(F.struct("owner", "repository")).alias("first"))
    spread = texts.groupBy("secret").agg(F.count_distinct("first.owner").alias("owners"), F.count_distinct("first.repository").alias("repositories"))
    return spread.where((F.col("owners") > SHARING) & (F.col("repositories") > SHARING)).select("secret")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``spans`` of every row, in the order of their starts.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, the
    matched ``value``, the SHA-256 digest of its ``secret`` and whether that is
    widely ``copied``. ``owner`` and ``repository`` name the columns that say
    whose a document is and what it belongs to; nulls count as one unknown
    owner. A null text has no spans. Repeated rows return as often as they occur.
    """
    text = F.coalesce("text", F.lit(""))
    fixed = F.concat(*[_matches(text, k, i) for i, k in enumerate(KINDS)])
    scanned = docs.select(
        F.col("doc_id"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        text.alias("text"),
        F.md5(text).alias("digest"),
        fixed.alias("fixed"),
        _matches(text, CANDIDATE, len(KINDS)).alias("candidates"),
    )
    # candidates inside another span would only repeat it
    apart = F.filter(
        "candidates", lambda c: ~F.exists("fixed", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    )
    spans = F.sort_array(F.concat("fixed", apart)).alias("spans")
    content = F.md5(F.lower(F.regexp_replace("text", r"[^\p{L}\p{N}]+", "")))
    content = F.when((F.size("fixed") > 0) | (F.size("candidates") > 0), content).alias("content")
    scanned = stored(scanned.select("doc_id", "owner", "repository", "digest", content, spans), "secret_spans")

    held = scanned.select("doc_id", "digest", "content", "owner", "repository", F.explode(F.array_distinct(F.col("spans.secret"))).alias("secret"))
    copied = held.join(_copied(held), "secret").groupBy("doc_id", "digest").agg(F.collect_set("secret").alias("copied"))
    copied = copied.select(F.col("doc_id").alias("id"), F.col("digest").alias("of"), "copied")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of"))
    judged = F.transform("spans", lambda s: s.withField("copied", F.coalesce(F.array_contains("copied", s["secret"]), F.lit(False))))
    return scanned.join(copied, same, "left").select("doc_id", judged.alias("spans"))


def secret_digests(found: DataFrame) -> DataFrame:
    """``find_secrets``' rows as counts, a digest and lists of spans.

    Counts are per kind, and of all spans by whether their secret is widely
    copied. ``base_sha256`` is a SHA-256 digest of all spans but generated-looking
    strings. ``spans`` lists those and the generated-looking strings that aren't
    copied, ``copied_spans`` every copied span of any kind.
    """

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(spans: Column, name: str) -> Column:
        return F.size(spans).cast("long").alias(name)

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    fixed = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    copied = F.filter("spans", lambda s: s["copied"])
    return found.select(
        "doc_id",
        *[count(of_kind(k.name), f"n_{k.name}") for k in KINDS],
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.filter("spans", lambda s: (s["rank"] < len(KINDS)) | ~s["copied"])).alias("spans"),
        count(copied, "n_copied"),
        count(F.filter("spans", lambda s: ~s["copied"]), "n_live"),
        listed(copied).alias("copied_spans"),
    )
