"""Detect credentials and distinguish copied examples from live secrets by owner count.

A key pasted from documentation appears under many unrelated owners, while a leaked key belongs to only a few.
Each candidate is therefore hashed, and each hash is counted across the corpus by repository and owner. Only hashes
and positions are shuffled or stored, never the raw values. No Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.functions.columns import let, named
from lakesmelt.llm.documents import document_key, join_findings
from lakesmelt.operators.joins import lookup_join
from lakesmelt.workspace import materialise


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting secrets.

    Candidates are the leftmost, non-overlapping matches of ``pattern`` whose value matches ``accepts``. The value
    is capture group ``group``, which must be at the end of the match. Candidates are always reported if the rule
    is ``certain``; otherwise they are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    accepts: str = ""
    certain: bool = True


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        accepts="^.{6}",
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule(
        "bearer",
        r"Bearer ([A-Za-z0-9._~+/=-]{16,})",
        group=1,
        accepts="[0-9]",
        certain=False,
    ),
    Rule("url_password", r"://[^\s:/@]++:([^\s:/@]{6,}+)(?=@)", group=1, certain=False),
    Rule(
        "opaque",
        "[A-Za-z0-9_+-]{32,}",
        accepts="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        certain=False,
    ),
)

# Matches dummy credentials: common placeholder words or a single repeated character.
PLACEHOLDER = r"(?i)example|changeme|placeholder|your[_-]|x{6}|\A(.)\1*+\z"


def find_secrets(
    documents: DataFrame,
    repository: str = "source",
    owner: str | None = None,
    example_owners: int = 10,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Scan the full ``text`` and add a ``secrets`` array of findings, sorted by start offset and then rule order.

    Each finding contains its ``kind``; the ``start``, ``end`` and ``value_start`` offsets in code points; the
    number of ``repositories`` and ``owners`` with the same value across the corpus; and a ``live`` flag. A value is
    live if it has fewer than ``example_owners`` owners and does not match ``PLACEHOLDER``. ``repository`` and
    ``owner`` are column names. If ``owner`` is omitted, it is the repository prefix before the first slash (as in
    ``owner/name``), or the full repository name if there is no slash.

    Null or empty text has no findings. A null owner or repository counts as one distinct value. Duplicate rows and
    rows with null or duplicate ids each get the findings for their own text. An existing ``secrets`` column is
    overwritten. Empty input produces empty output.
    """
    owner_col = (
        named(owner)
        if owner
        else F.substring_index(named(repository).cast("string"), "/", 1)
    )
    candidates = materialise(
        _extract_candidates(documents, named(repository), owner_col, rules), "secrets"
    )
    occurrences = candidates.select("value_hash", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("value_hash", "owner").count()
    counts = per_owner.groupBy("value_hash").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )
    # Most values occur in only one repository; filter them out to keep the lookup table small.
    counts = materialise(counts.filter(F.col("repositories") > 1), "owners")
    with_counts = lookup_join(candidates, counts, ["value_hash"]).fillna(
        1, ["repositories", "owners"]
    )
    classified = with_counts.withColumn(
        "live", (F.col("owners") < example_owners) & F.col("looks_live")
    )

    is_certain = F.lit([rule.certain for rule in rules])[F.col("rule")]
    kind = F.lit([rule.kind for rule in rules])[F.col("rule")].alias("kind")
    finding = F.struct(
        "start", "rule", kind, "value_start", "end", "repositories", "owners", "live"
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_set(finding)), lambda item: item.dropFields("rule")
    )
    findings = (
        classified.filter(is_certain | F.col("live"))
        .groupBy("key")
        .agg(sorted_findings.alias("finding"))
    )
    joined, findings_col = join_findings(documents, materialise(findings, "findings"))
    return joined.withColumn("secrets", F.coalesce(findings_col, F.array())).drop(
        findings_col
    )


def redact(text: Column, secrets: Column, placeholder: str = "<SECRET>") -> Column:
    """Replace secret values in ``text`` with ``placeholder``, merging overlapping spans. Nulls are preserved."""
    # With starts and ends sorted independently, the span from an end to the next start contains no secret.
    ends = F.array_prepend(F.sort_array(secrets["end"]), 0)
    starts = F.array_append(F.sort_array(secrets["value_start"]), F.length(text))

    def replace_secrets(utf32: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            # Fixed-width UTF-32 allows slicing without scanning from the start. The BOM preserves a leading U+FEFF.
            with_bom = F.concat(
                F.lit(b"\x00\x00\xfe\xff"),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return F.when(start <= end, F.decode(with_bom, "UTF-32"))

        return F.array_join(F.zip_with(ends, starts, extract_gap), placeholder)

    return F.when(
        F.size(secrets) > 0,
        let(F.encode(F.make_valid_utf8(text), "UTF-32"), replace_secrets),
    ).otherwise(text)


def _extract_candidates(
    documents: DataFrame, repository: Column, owner: Column, rules: tuple[Rule, ...]
) -> DataFrame:
    """Return one row per accepted match, with offsets computed from a running sum of gap and match lengths."""
    matches = F.concat(
        *(
            _find_rule_matches(F.col("text"), index, rule)
            for index, rule in enumerate(rules)
        )
    )
    key_cols = [
        document_key().alias("key"),
        owner.alias("owner"),
        repository.alias("repository"),
    ]
    matches_df = documents.select(*key_cols, matches.alias("matches"))
    # With plain inline, Spark would evaluate the regexes a second time to pre-filter texts that have no match.
    matches_df = matches_df.select(
        "key", "owner", "repository", F.inline_outer("matches")
    )
    matches_df = (
        matches_df.filter(F.coalesce(F.col("rule"), F.lit(-1)) >= 0)
        .repartition("key", "owner", "repository")
        .distinct()
    )
    window = Window.partitionBy("key", "owner", "repository", "rule").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(window).cast("int")
    positions = {
        "start": end - F.col("length"),
        "value_start": end - F.col("value_length"),
        "end": end,
    }
    candidates = matches_df.withColumns(positions).filter(
        F.col("value_hash").isNotNull()
    )
    return candidates.select(
        "key", "owner", "repository", "rule", *positions, "value_hash", "looks_live"
    )


def _find_rule_matches(text: Column, rule_index: int, rule: Rule) -> Column:
    """Return all matches of ``rule``, each with the length of the preceding gap. Rejected matches have a null hash."""

    def build_match_struct(entry: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            match_index.alias("number"),
            F.length(entry["gap"]).alias("gap"),
            F.length(entry["match"]).alias("length"),
            F.length(entry["value"]).alias("value_length"),
            F.when(
                entry["value"].rlike(rule.accepts), F.unhex(F.sha2(entry["value"], 256))
            ).alias("value_hash"),
            (~entry["value"].rlike(PLACEHOLDER)).alias("looks_live"),
        )

    def build_match_array(values: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(values))
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        entries = F.arrays_zip(gaps, matches, values).cast(
            "array<struct<gap:string,match:string,value:string>>"
        )
        return F.when(
            F.size(values) > 0, F.transform(entries, build_match_struct)
        ).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), rule.group), build_match_array
    )
