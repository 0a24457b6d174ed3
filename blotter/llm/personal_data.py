"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Everything is an expression on the text column, so a scan finds and masks
personal data without a shuffle and without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds that follow fixed rules, in the order that spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: A span counts from this score.
LEAST_SCORE = 0.5
#: Characters before a span in which context words count.
CONTEXT = 40

# Per kind: a quick test whether a text can hold any; the pattern; a check of the match m; the score of a
# confirmed span without context; and context words. Possessive repeats keep long runs of digits or dots cheap;
# \G lets a match start where the one before it ended.
_LUHN = """aggregate(sequence(1, length(d)), 0, (s, i) -> s + CASE
    WHEN i % 2 = 1 THEN int(substr(d, -i, 1)) WHEN int(substr(d, -i, 1)) < 5 THEN 2 * int(substr(d, -i, 1))
    ELSE 2 * int(substr(d, -i, 1)) - 9 END) % 10 = 0"""
_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_MOD_97 = """aggregate(sequence(1, length(d)), 0, (s, i) ->
    (s * IF(substr(d, i, 1) < 'A', 10, 100) + instr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', substr(d, i, 1)) - 1) % 97) = 1"""


def _with_digits(check: str, digits: str = _DIGITS) -> str:
    return f"exists(array({digits}), d -> {check})"


_RULES = {
    "email": (
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true", 0.9, "mail|contact|write",
    ),
    "ip": (
        "text rlike '[0-9][.][0-9]'",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"forall(split(m, '[.]'), p -> double(p) <= 255)", 0.6, "address|host|server|login",
    ),
    "card": (
        "text rlike '[0-9][ -]?[0-9]'",
        r"[0-9](?:[\x20-]?[0-9])++",
        _with_digits(f"length(d) BETWEEN 12 AND 19 AND {_LUHN}"), 0.8, "card|visa|credit|pay",
    ),
    "phone": (
        "contains(text, '+')",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _with_digits("length(d) BETWEEN 9 AND 15"), 0.7, "phone|call|tel|mobile",
    ),
    "iban": (
        "text rlike '[A-Z]{2}[0-9]{2}'",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _with_digits(_MOD_97, "concat(substr(replace(m, ' '), 5), left(m, 4))"), 0.8, "iban|account|bank",
    ),
    "id": (
        "text rlike '[0-9]-[0-9]{2}-[0-9]'",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "true", 0.3, "ssn|social|security|identity",
    ),
}


def _spans(kind: str) -> Column:
    """Confirmed spans of one kind: kind, start, end (exclusive, in code points) and score."""
    quick, pattern, check, score, context = _RULES[kind]
    pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
    found = f"""aggregate(
        sequence(0, size(matches) - 1),
        named_struct('at', 0, 'found', cast(array() AS array<struct<m: string, start: int, end: int>>)),
        (s, i) -> named_struct('at', s.at + length(gaps[i]) + length(matches[i]), 'found', array_append(s.found,
            named_struct('m', matches[i], 'start', s.at + length(gaps[i]), 'end', s.at + length(gaps[i]) + length(matches[i])))),
        s -> s.found)"""
    near = f"substr(text, greatest(1, x.start + 1 - {CONTEXT}), least(x.start, {CONTEXT})) rlike '(?i){context}'"
    return F.expr(f"""CASE WHEN {quick} THEN flatten(transform(
        filter(array(named_struct('matches', regexp_extract_all(text, '{pattern}', 0))), a -> size(a.matches) > 0),
        a -> flatten(transform(array(named_struct('matches', a.matches, 'gaps', split(text, '{pattern}', -1))), b ->
            transform(filter({found.replace('matches', 'b.matches').replace('gaps', 'b.gaps')}, x -> exists(array(x.m), m -> {check})),
                x -> named_struct('kind', '{kind}', 'start', x.start, 'end', x.end, 'score',
                    double({score}) + IF({near}, 0.25, 0) * (1 - {score}) * 2))))))
        ELSE cast(array() AS array<struct<kind: string, start: int, end: int, score: double>>) END""")


def find_personal_data(texts: DataFrame) -> DataFrame:
    """Add personal_data to rows with a text column: spans of kind, start, end and score, by start.

    start and end count code points; end is exclusive. Spans of one kind never
    overlap, spans of different kinds may. A NULL text counts as empty and
    gets an empty list. A column of that name is replaced.
    """
    kept = [c for c in texts.columns if c not in ("personal_data", "text")]
    found = texts.select(*kept, "text", F.coalesce("text", F.lit("")).alias("_text"))
    found = found.select(*kept, F.col("text").alias("_original"), F.col("_text").alias("text"))
    found = found.withColumns({f"_{kind}": _spans(kind) for kind in _RULES})
    order = {kind: k for k, kind in enumerate(_RULES)}
    place = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    keyed = F.transform(
        F.filter(F.concat(*[f"_{kind}" for kind in _RULES]), lambda x: x.score >= LEAST_SCORE),
        lambda x: F.struct(x.start.alias("start"), place[x.kind].alias("place"), x.alias("span")),
    )
    spans = F.transform(F.array_sort(keyed), lambda x: x.span)
    return found.select(*kept, F.col("_original").alias("text"), spans.alias("personal_data"))


def mask_personal_data(texts: DataFrame) -> DataFrame:
    """Replace every span of personal data in text by its kind in brackets, such as <EMAIL>.

    Of overlapping spans the first gives the name, and all of them go. Other
    columns stay as they are; a NULL text stays NULL.
    """
    masked = F.expr("""aggregate(personal_data, named_struct('at', 0, 'out', ''), (s, x) -> named_struct(
        'at', greatest(s.at, x.end),
        'out', IF(x.start < s.at, s.out, concat(s.out, substr(text, s.at + 1, x.start - s.at), '<', upper(x.kind), '>'))),
        s -> concat(s.out, substr(text, s.at + 1)))""")
    text = F.when(F.size("personal_data") > 0, masked).otherwise(F.col("text"))
    names = [F.col(c) if c != "text" else text.alias("text") for c in texts.columns]
    return find_personal_data(texts).select(*names)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: numbers by kind, and all spans as kind:start:end."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents).select("doc_id", "personal_data")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ","
    )
    base = F.filter("personal_data", lambda x: x.kind.isin(*BASE_KINDS))
    counts = [
        F.expr(f"bigint(size(filter(personal_data, x -> x.kind = '{kind}')))").alias(f"n_{kind}")
        for kind in BASE_KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))
