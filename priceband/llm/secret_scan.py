"""Secret scanning with multipart credential linking, using only built-in DataFrame functions.

Standalone patterns are always reported. Weak patterns, such as a username, a host or a random-looking string, are
common in harmless text. They are reported only when a complementary part of a credential appears nearby in the same
scope, meaning there is no blank line or ``[section]`` heading between them.

Matching runs before any shuffle. Only match offsets are shuffled, never the secrets themselves.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceband.llm.rows import content_hash, join_results
from priceband.llm.tables import scratch_tables, materialize


@dataclass(frozen=True)
class SecretPattern:
    """Detection rule for one kind of finding. The span is the only capture group of ``regex`` and must end the match.

    Leftmost, non-overlapping matches are extracted first, then those whose span does not match ``valid`` are dropped.
    A pattern with ``partners`` is weak: it requires a nearby match of one of those kinds.
    """

    kind: str
    regex: str
    valid: str = ""
    partners: tuple[str, ...] = ()


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START_REGEX = r"(?<![A-Za-z0-9])"
_SECRET_KINDS = ("assign", "hex", "opaque", "password")
_IDENTIFIER_KINDS = ("access", "session", "user")

# Order matters: it breaks ties between findings with the same start offset.
PATTERNS = (
    SecretPattern(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        valid=".{6}",
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", r"([0-9a-f]{24,})"),
    SecretPattern("session", r"(ASIA[A-Z0-9]{16,})", partners=_SECRET_KINDS),
    SecretPattern(
        "user",
        rf"(?i)(?:{_NAME_START_REGEX}(?:user(?:name)?|login|(?:client|account|key)_?id){_ASSIGNMENT_REGEX}|://(?=[^\s:/@]+:[^\s/@]+@))"
        r"([A-Za-z0-9@_.-]+)",
        partners=_SECRET_KINDS,
    ),
    SecretPattern(
        "password",
        rf"(?i)(?:{_NAME_START_REGEX}(?:pwd|pass(?:word|wd|phrase)?|secret_?key){_ASSIGNMENT_REGEX}|://[^\s:/@]+:(?=[^\s/@]+@))"
        r"""([^\s"'@;,]{3,})""",
        partners=(*_IDENTIFIER_KINDS, "endpoint"),
    ),
    SecretPattern(
        "opaque",
        r"([A-Za-z0-9+/_-]{32,}+={0,2})",
        "^(?=.*[A-Z])(?=.*[a-z]).*[0-9]",
        _IDENTIFIER_KINDS,
    ),
    SecretPattern(
        "endpoint",
        rf"(?i)(?:://(?:[^\s/@]+@)?|{_NAME_START_REGEX}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}(?![a-z0-9+]+://))"
        r"([a-z0-9][a-z0-9.-]*[a-z0-9](?::[0-9]+)?)",
        partners=("assign", "access", "password"),
    ),
)

_SCOPE_BREAK = SecretPattern("break", r"\n[\x20\t\r]*(\n|\[[^\[\]\n]+\])")


def find_secrets(
    docs: DataFrame,
    reach: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start``, ``end`` and ``linked`` structs sorted by start, then kind.

    Offsets are zero-based code point positions, and the end is exclusive. A ``linked`` finding is a weak match with
    a partner at most ``reach`` characters away. It is omitted if it is contained in a standalone finding.
    With ``whole_matches``, an assignment's span starts at its keyword instead of covering only its value.

    Null or empty text gets an empty array. Texts are scanned in full regardless of length. Duplicate rows and rows
    with null ids are handled like any other row.
    """
    key = content_hash(id_col, text_col)
    with scratch_tables(docs.sparkSession, "secrets") as store:
        matches = store(_find_matches(docs.select(key, text_col).toDF("key", "text")))
        span_cols = ("key", "start", "rank", "end")
        standalone = matches.filter(~_is_weak_pattern()).withColumn(
            "start", F.col("match_start" if whole_matches else "start")
        )
        findings = standalone.select(*span_cols).union(
            _find_paired_weak_matches(matches, reach).select(*span_cols).distinct()
        )
        spans = findings.groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct(*span_cols[1:]))).alias("spans")
        )
        results = materialize(
            spans.select("key", F.transform("spans", _describe_span).alias("secrets")),
            "secrets",
        )
    return join_results(docs, key, results).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )


def _is_weak_pattern(rank: Column | None = None) -> Column:
    weak_ranks = [index for index, pattern in enumerate(PATTERNS) if pattern.partners]
    return (F.col("rank") if rank is None else rank).isin(weak_ranks)


def _describe_span(span: Column) -> Column:
    kind = F.lit([pattern.kind for pattern in PATTERNS])[span["rank"]]
    fields = {
        "kind": kind,
        "start": span["start"],
        "end": span["end"],
        "linked": _is_weak_pattern(span["rank"]),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return each valid match with its pattern's ``rank``, its span and its ``scope``.

    ``covered`` is true if the span is contained in a standalone finding.
    """
    patterns = [*PATTERNS, _SCOPE_BREAK]
    match_arrays = [
        F.regexp_extract_all("text", F.lit(pattern.regex), 0) for pattern in patterns
    ]
    matched = texts.select(
        "key",
        "text",
        *(matches.alias(p.kind) for p, matches in zip(PATTERNS, match_arrays)),
    )
    has_weak_match = (
        F.greatest(*(F.size(pattern.kind) for pattern in PATTERNS if pattern.partners))
        > 0
    )
    matched = matched.withColumn(
        _SCOPE_BREAK.kind, F.when(has_weak_match, match_arrays[-1])
    )
    offsets = F.concat(
        *(_match_offsets(rank, pattern) for rank, pattern in enumerate(patterns))
    )
    offsets = matched.select("key", F.inline(offsets)).distinct().repartition("key")

    end = F.sum("advance").over(Window.partitionBy("key", "rank").orderBy("number"))
    spans = (
        offsets.withColumn("end", end)
        .filter("valid")
        .withColumn("start", F.col("end") - F.col("length"))
    )
    running_window = Window.partitionBy("key").orderBy("start")
    is_break = F.col("rank") == len(PATTERNS)
    scope = F.count_if(is_break).over(running_window)
    is_covered = F.max(
        F.when(~_is_weak_pattern() & ~is_break, F.col("end")).otherwise(0)
    ).over(running_window) >= F.col("end")
    offset_cols = (
        "start",
        "end",
        (F.col("end") - F.col("match_length")).alias("match_start"),
    )
    return spans.select(
        "key", "rank", *offset_cols, scope.alias("scope"), is_covered.alias("covered")
    ).filter(~is_break)


def _match_offsets(rank: int, pattern: SecretPattern) -> Column:
    """Return a struct per match with its span ``length`` and its end offset relative to the previous match's end."""
    matches = F.col(pattern.kind)

    def to_offset_struct(segment: Column, index: Column) -> Column:
        end_delta = F.length(segment["gap"]) + F.length(segment["match"])
        fields = {
            "rank": F.lit(rank),
            "number": index,
            "advance": end_delta,
            "match_length": F.length(segment["match"]),
        }
        fields |= {
            "length": F.length(segment["span"]),
            "valid": segment["span"].rlike(pattern.valid),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    gaps = F.slice(F.split("text", pattern.regex), 1, F.size(matches))
    spans = F.regexp_extract_all("text", F.lit(pattern.regex), 1)
    segments = F.arrays_zip(
        gaps.alias("gap"), matches.alias("match"), spans.alias("span")
    )
    return F.when(
        F.size(matches) > 0, F.transform(segments, to_offset_struct)
    ).otherwise(F.array())


def _find_paired_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return the weak matches that have a partner within ``reach`` characters, using a binned range join.

    Matches of the same kind in a bin are first merged into one bounding interval, so the join stays linear at any
    match density. This is exact because a gap within a bin is too narrow to contain a candidate padded by ``reach``.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / (reach + 1)), F.floor(end / (reach + 1)))
        )

    bounds = matches.withColumn("bin", explode_bins(F.col("start"), F.col("end")))
    bounds = bounds.groupBy("key", "scope", "bin", F.col("rank").alias("partner"))
    bounds = bounds.agg(F.min("start").alias("first"), F.max("end").alias("last"))

    ranks = {pattern.kind: rank for rank, pattern in enumerate(PATTERNS)}
    partner_ranks = F.array(
        *(
            F.lit([ranks[kind] for kind in pattern.partners]).cast("array<int>")
            for pattern in PATTERNS
        )
    )
    low = F.col("start") - reach
    high = F.col("end") + reach
    candidates = matches.filter(~F.col("covered")).withColumn(
        "partner", F.explode(partner_ranks[F.col("rank")])
    )
    candidates = candidates.withColumn("bin", explode_bins(low, high)).join(
        bounds, ["key", "scope", "bin", "partner"]
    )
    return candidates.filter((F.col("first") <= high) & (F.col("last") >= low))
