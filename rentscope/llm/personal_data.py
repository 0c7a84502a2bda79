"""Personal data by fixed patterns, and by the words that tend to stand before it.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern and checked
(parts up to 255, Luhn digit, number of digits). They are also the seeds of a bootstrap: values with
digits form a graph with the label before them ("account: X-1234567"). Over a few rounds a label
is trusted as far as its values are known to be personal, and a value as far as its most trusted
label. Values that reach enough trust support further labels, as seeds do. Labels that end up trusted
mark further values, of kind ``id``.

All of it is DataFrame expressions. Trusted labels stay in a table and reach the documents by a hash
of the text. Null texts count as empty; repeated rows get the same spans. Input columns named
``spans`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.batches import stored, without

#: Possessive forms of the patterns; they start where a run of their characters starts or a match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A label, what separates it from its value, and a value of 6 to 64 characters with a digit.
LABELLED = (
    r"(?<!\p{L})\p{L}{2,24}[\s:=#]{1,3}[\"']?(?=[^\s\"'=:]{0,63}[0-9])[^\s\"'=:]{5,63}[\p{L}0-9]"
)
SPAN = "array<struct<start:int,place:int,end:int,kind:string,value:string>>"


def _found(text: Column, pattern: str, needs: str, kind: str, place: int) -> Column:
    """All matches of a pattern with their code point positions."""
    values = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    # what lies between the matches tells where they are
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        one = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.when(
            pair["value"].isNotNull(), F.struct(end.alias("at"), F.concat(found["spans"], F.array(one)).alias("spans"))
        ).otherwise(found)

    nothing = F.array().cast(SPAN)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(needs), spans).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def worth(i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda t, i: t + worth(i))
    return total % 10 == 0


def base_spans(text: Column) -> Column:
    """Checked matches of the four patterns, sorted by start, then by kind."""
    parts = lambda v: F.forall(F.split(v, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    checks = {
        "email": lambda v: F.lit(True),
        "ip": parts,
        "card": lambda v: F.when(F.length(_digits(v)).between(14, 19), _luhn(_digits(v))).otherwise(False),
        "phone": lambda v: F.length(_digits(v)).between(10, 15),
    }
    needs = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
    found = [
        F.filter(_found(text, PATTERNS[kind], needs[kind], kind, i), lambda s: checks[kind](s["value"]))
        for i, kind in enumerate(PATTERNS)
    ]
    return F.sort_array(F.concat(*found))


def labelled_values(text: Column, base: Column) -> Column:
    """Values with a label: label, value, start, end, and whether a base span touches them."""

    def read(match: Column) -> Column:
        value = F.regexp_extract(match["value"], r"([^\s\"'=:]+)$", 1)
        start = match["end"] - F.length(value)
        known = F.exists(base, lambda b: (b["start"] < match["end"]) & (b["end"] > start))
        return F.struct(
            F.lower(F.regexp_extract(match["value"], r"^(\p{L}+)", 1)).alias("label"), value.alias("value"),
            start.alias("start"), match["end"].alias("end"), known.alias("known"),
        )

    return F.transform(_found(text, LABELLED, "[0-9]", "id", len(PATTERNS)), read)


def trusted_labels(docs: DataFrame, text: str = "text", rounds: int = 3, trust: float = 0.8, seeds: int = 5) -> DataFrame:
    """Labels whose values are personal with a confidence of ``trust`` or more: text_hash, labels.

    A label needs ``seeds`` different values that are known or were trusted a round before. Only texts in which a trusted label stands
    before an unknown value have a row.
    """
    rows = docs.select(F.col(text).cast("string").alias("text")).where(F.col("text").rlike("[0-9]"))
    rows = rows.withColumn("base", base_spans(F.col("text")))
    places = stored(
        rows.select(F.xxhash64("text").alias("text_hash"), F.explode(labelled_values(F.col("text"), F.col("base"))).alias("v"))
        .select("text_hash", "v.label", "v.value", "v.known"),
        "labelled",
    )
    graph = stored(places.groupBy("label", "value").agg(F.max("known").alias("seed")), "labels")
    scored = graph.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        labels = scored.groupBy("label").agg(F.avg("score").alias("trust"), F.count_if(F.col("score") >= trust).alias("seeds"))
        supported = labels.where(F.col("seeds") >= seeds)
        values = graph.join(supported, "label").groupBy("value").agg(F.max("trust").alias("trust"))
        scored = graph.join(values, "value", "left").withColumn(
            "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))
        ).drop("trust")
    trusted = stored(supported.where(F.col("trust") >= trust).select("label"), "trusted")
    marked = places.where("not known").join(trusted, "label").groupBy("text_hash").agg(F.collect_set("label").alias("labels"))
    return stored(marked, "marked")


def find_personal_data(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with ``spans``: start, end (code points), kind and value, sorted by start."""
    labels = trusted_labels(docs, text, **options)
    rows = without(docs, "spans")
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    if labels.isEmpty():
        return rows.withColumn("spans", base_spans(content))
    # texts with equal hashes share their labels, which does no harm: all of them are trusted
    labels = labels.withColumnsRenamed({"text_hash": "_text_hash", "labels": "_labels"})
    rows = rows.join(labels, F.xxhash64(content) == F.col("_text_hash"), "left").withColumn("spans", base_spans(content))
    marked = F.filter(labelled_values(content, F.col("spans")), lambda v: ~v["known"] & F.array_contains("_labels", v["label"]))
    added = F.transform(marked, lambda v: F.struct(
        v["start"].alias("start"), F.lit(len(PATTERNS)).alias("place"), v["end"].alias("end"), F.lit("id").alias("kind"), v["value"].alias("value")
    ))
    spans = F.when(F.col("_labels").isNotNull(), F.sort_array(F.concat("spans", added))).otherwise(F.col("spans"))
    return rows.withColumn("spans", spans).drop("_text_hash", "_labels")


def redact(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets."""
    found = find_personal_data(docs, text, **options)

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mask = F.concat(F.lit("<"), span["kind"], F.lit(">"))
        after = F.struct(span["end"].alias("at"), F.concat(done["text"], gap, mask).alias("text"))
        return F.when(span["end"] > done["at"], after).otherwise(done)

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", begin, cut, rest)).otherwise(F.col(text))
    return found.withColumn(text, clean).drop("spans")
