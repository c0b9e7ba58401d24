"""Find credentials, also those whose parts only mean something together.

Assignments to secret names, cloud access ids and long hex strings always count.
Weaker parts - a user name, an endpoint, a random-looking string - count only
where a part that completes them starts within the same scope: the number of
characters given.  The parts of a document are joined with each other by their
intervals inside its row, so nothing is shuffled and no document meets another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.spans import blank_out, matches

BASE_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("login", "opaque", "endpoint")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}+"
LOGIN = r"""(?i:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})"""
OPAQUE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}"
ENDPOINT = r"""(?i:https?|ftps?|ssh|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]{3,}"""

# Which kinds complete each weak kind.
COMPLETES = {
    "login": ("assign", "hex", "opaque"),
    "opaque": ("access", "login", "endpoint"),
    "endpoint": ("assign", "access", "hex"),
}


def mixed(match: Column, _: Column) -> Column:
    """Strings with lower case, upper case and digits, as random keys have."""
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")


def base_spans(text: Column) -> Column:
    """Spans of the strong kinds, in order."""
    return F.array_sort(F.concat(
        matches(text, "assign", 0, ASSIGN, lambda _, value: F.length(value) >= 6, group=1),
        matches(text, "access", 1, ACCESS), matches(text, "hex", 2, HEX)))


def weak_spans(text: Column) -> Column:
    return F.concat(matches(text, "login", 3, LOGIN), matches(text, "opaque", 4, OPAQUE, mixed), matches(text, "endpoint", 5, ENDPOINT))


def linked(weak: Column, base: Column, scope: int) -> Column:
    """The weak parts that a part of a completing kind joins within scope characters.

    Parts that overlap say the same thing twice and do not complete each other.
    """
    parts = F.concat(base, weak)

    def completed(part: Column) -> Column:
        def joins(other: Column) -> Column:
            pairs = [(part["kind"] == kind) & other["kind"].isin(*others) for kind, others in COMPLETES.items()]
            near = ((other["start"] >= part["end"]) & (other["start"] - part["end"] <= scope)) | (
                (part["start"] >= other["end"]) & (part["start"] - other["end"] <= scope))
            return near & (pairs[0] | pairs[1] | pairs[2])
        return F.exists(parts, joins)

    return F.when(F.size(parts) > 1, F.filter(weak, completed)).otherwise(F.slice(weak, 1, 0))


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """docs with two more columns: strong_spans, and secret_spans with the linked weak parts too, both sorted.

    A null text counts as empty and has no spans.  Columns of those names that
    docs may have are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    # One step after another, so that each pattern runs once a row.
    found = docs.withColumn("strong_spans", base_spans(text)).withColumn("secret_spans", weak_spans(text))
    return found.withColumn("secret_spans", F.array_sort(F.concat("strong_spans", linked(F.col("secret_spans"), F.col("strong_spans"), scope))))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by [SECRET]; a null text stays null."""
    return blank_out(text, spans, lambda _: F.lit("[SECRET]"))
