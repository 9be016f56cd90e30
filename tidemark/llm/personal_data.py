"""Find personal data in texts: known kinds by their form, others by learned contexts.

Emails, IP addresses, payment cards and phone numbers are found by pattern and checked. They,
and strings with the form of a digest or key, are the seeds of a bootstrap. The words before a
seed are a lexical pattern. Patterns and the strings that they introduce form a graph, on
which confidence spreads: a pattern is trusted as far as its strings are, a string as far as
its best pattern. Strings that a trusted pattern introduces are found as identifiers, whatever
their own form.

Spans are counted in code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import checkpointed, read_table

# The patterns find the leftmost longest matches. Quantifiers are possessive and a match starts
# only where a run of its characters does, which keeps the search linear in long runs.
_EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

#: A string that may identify someone or something: letters and digits mixed, or digits only.
_CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"

#: The forms of common digests and keys, which seed the bootstrap.
_SECRET = r"^(?=.*[a-fA-F])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$"

SPANS_TYPE = "array<struct<kind:string,start:int,stop:int,value:string,before:string>>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of spans with the matched text and the text between it and the match before."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS_TYPE).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["before"])
        stop = begin + F.length(pair["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), begin.alias("start"), stop.alias("stop"), pair["value"].alias("value"), pair["before"].alias("before")
        )
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(
        F.arrays_zip(between.alias("before"), found.alias("value")), lambda pair: pair["value"].isNotNull()
    )
    return F.aggregate(pairs, start, add)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.reverse(_digits(value))

    def weigh(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh)
    return F.length(digits).between(12, 19) & F.when(F.length(digits) <= 19, total % 10 == 0)


def known_spans(text: Column) -> Column:
    """All valid emails, IP addresses, cards and phone numbers of a text, by kind."""
    octet = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    nothing = F.array().cast(SPANS_TYPE)
    digit = text.rlike("[0-9]")
    email = F.when(F.contains(text, F.lit("@")), _matches(text, _EMAIL, "email"))
    ip = F.when(digit, F.filter(_matches(text, _IP, "ip"), lambda s: s["value"].rlike(rf"^{octet}(?:\.{octet}){{3}}$")))
    card = F.when(digit, F.filter(_matches(text, _CARD, "card"), lambda s: _is_card(s["value"])))
    phone = F.when(
        F.contains(text, F.lit("+")) & digit,
        F.filter(_matches(text, _PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(9, 15)),
    )
    return F.concat(*(F.coalesce(spans, nothing) for spans in (email, ip, card, phone)))


def candidate_spans(text: Column) -> Column:
    """Strings with the looks of an identifier, each with the text before it."""
    found = F.when(text.rlike("[0-9]"), _matches(text, _CANDIDATE, "id"))
    return F.coalesce(found, F.array().cast(SPANS_TYPE))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["stop"]) & (span["start"] < other["stop"]))


def learn_patterns(
    instances: DataFrame, *, iterations: int = 4, smoothing: float = 2.0, trusted: float = 0.6, min_strings: int = 5
) -> DataFrame:
    """Trusted contexts from rows of (context, value, seed).

    Distinct strings count, not occurrences, so that copies of a text add nothing. A
    pattern's confidence is the mean confidence of its strings, with ``smoothing`` doubtful
    strings added; a string's is that of its best pattern, or 1 for a seed. After the last
    iteration a pattern is trusted from ``trusted`` on if it introduces ``min_strings``
    distinct strings.
    """
    edges = checkpointed(
        instances.where("context != ''").groupBy("context", "value").agg(F.max("seed").alias("seed"))
    )
    belief = edges.withColumn("belief", F.col("seed").cast("double"))
    for step in range(iterations):
        patterns = belief.groupBy("context").agg(
            (F.sum("belief") / (F.count("*") + smoothing)).alias("confidence"), F.count("*").alias("strings")
        )
        if step == iterations - 1:
            break
        best = edges.join(patterns, "context").groupBy("value").agg(F.max("confidence").alias("best"))
        belief = checkpointed(
            edges.join(best, "value").select(
                "context", "value", F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("belief")
            )
        )
    return checkpointed(patterns.where((F.col("confidence") >= trusted) & (F.col("strings") >= min_strings)))


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans): all personal data of every document, by start, then kind.

    ``spans`` holds (kind, start, stop, value); learned identifiers have the kind ``id`` and
    never overlap the known kinds. A NULL or empty text has none. Keys may repeat or be NULL;
    each row gets its own result. Other columns are ignored.
    """
    plain = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    known = known_spans(F.col("text"))
    found = checkpointed(
        plain.select(
            F.monotonically_increasing_id().alias("row"), "key", known.alias("known"), candidate_spans(F.col("text")).alias("maybe")
        )
        .withColumn("maybe", F.filter("maybe", lambda span: ~_overlaps(span, F.col("known"))))
        .withColumns({side: F.transform(side, _with_context) for side in ("known", "maybe")})
    )
    spans = found.select("row", F.explode(F.concat("known", "maybe")).alias("span")).select("row", "span.*")
    seed = (F.col("kind") != "id") | F.col("value").rlike(_SECRET)
    patterns = learn_patterns(spans.select("context", "value", seed.alias("seed")))
    learned = (
        spans.where("kind = 'id'")
        .join(patterns.select("context"), "context")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("rank"), "kind", "stop", "value")).alias("learned"))
    )
    rank = F.array(*(F.lit(kind) for kind in KINDS))
    own = F.transform(
        "known",
        lambda s: F.struct(
            s["start"].alias("start"), (F.array_position(rank, s["kind"]) - 1).cast("int").alias("rank"), s["kind"].alias("kind"), s["stop"].alias("stop"), s["value"].alias("value")
        ),
    )
    everything = F.concat(own, F.coalesce("learned", F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int,value:string>>")))
    return found.join(learned, "row", "left").select(
        F.col("key").alias(key),
        F.transform(
            F.array_sort(everything),
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value")),
        ).alias("spans"),
    )


def _with_context(span: Column) -> Column:
    """The span with its lexical pattern: the last two words before it, lower-cased."""
    words = F.regexp_extract(F.substring(span["before"], -48, 48), r"(\S*\s*\S*\s*)\z", 1)
    return F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"), span["value"].alias("value"), F.lower(words).alias("context")
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ","
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlaps merge."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"), F.concat(state["pieces"], F.array(gap, mark)).alias("pieces")
        )

    done = F.aggregate(spans, start, add)
    masked = F.concat(F.array_join(done["pieces"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the personal data of every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "id")
    return found.select(
        "doc_id",
        *(of(kind) for kind in KINDS),
        F.sha2(F.encode(spans_text(known), "UTF-8"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
