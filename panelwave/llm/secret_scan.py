"""Finding credentials in texts, with built-in functions only.

Some secrets can be told by themselves: values assigned to a name like
``password``, access keys with a known beginning, long hexadecimal strings.
Others are too weak alone: any long mixed token may be a key, any url an
endpoint.  Credentials come in parts, though, so weak candidates are linked
by position: one is reported only if the parts that complement it stand
beside it, within the same scope of the same text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwave.llm.frames import filled
from panelwave.session import materialize

SCOPE = 200  # code points between the parts of one credential

#: Kinds in the order in which spans with the same start are listed: pattern, group that holds the value, its least
#: length, and the role that the part has in a credential.
KINDS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
        "secret",
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret"),
    "key": (
        r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_-]*[A-Z0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}",
        0,
        20,
        "secret",
    ),
    "identifier": (
        r"""(?:(?i:user(?:name)?|login|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?"""
        r"""|(?<=://)(?=[^\s:/@"'<>]+:[^\s/@"'<>]+@))([A-Za-z0-9@_.-]+)""",  # also the user in user:password@host
        1,
        3,
        "identifier",
    ),
    "endpoint": (r"""(?<![a-z])[a-z][a-z0-9+]{2,12}://[^\s"'<>]+""", 0, 8, "endpoint"),
}
BASE = ("assign", "access", "hex")
#: For each weak kind, sets of roles; of each set one must be near.
COMPLEMENTS = {
    "key": [("identifier", "endpoint")],
    "identifier": [("secret",)],
    "endpoint": [("identifier",), ("secret",)],
}


def _matches(kind: str) -> Column:
    """The matches of a kind in ``text``: what lies before each since the last one, its length, and if it counts.

    Matches are found from the left and don't overlap; one with too short a
    value is dropped afterwards, as it still takes its place.
    """
    pattern, group, least, _ = KINDS[kind]
    whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else whole
    spans = F.transform(
        F.arrays_zip(whole.alias("m"), value.alias("v"), F.slice(F.split("text", pattern, -1), 1, F.size(whole)).alias("g")),
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            F.length(x["g"]).alias("gap"),
            F.length(x["m"]).alias("length"),
            (F.length(x["v"]) >= least).alias("counts"),
        ),
    )
    return F.when(F.regexp_like("text", F.lit(pattern)), spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_spans`` (these three kinds) and ``spans`` (with linked
    weak candidates).  Spans read ``kind:start:end`` in code points, the end
    exclusive, ordered by start and joined by commas.  A null text counts as
    empty and has no spans; repeated rows get the same answer.
    """
    found = materialize(
        docs.select(F.col(f"`{id_col}`").alias("doc_id"), filled(text_col).alias("text")).select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.concat(*[F.coalesce(_matches(kind), F.array().cast(_MATCHES)) for kind in KINDS]).alias("matches"),
        ),
        "secret-candidates",
    )
    text = ["doc_id", "text_hash"]
    listed = (
        found.filter("size(matches) > 0")
        .dropDuplicates(text)
        .select(*text, F.posexplode("matches").alias("nth", "m"))
        .select(*text, "nth", "m.*")
    )
    order = reduce(lambda rest, kind: F.when(F.col("kind") == kind[1], kind[0]).otherwise(rest), enumerate(KINDS), F.lit(None))
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy(*text, "kind").orderBy("nth"))
    placed = (
        listed.withColumn("end", end)
        .filter("counts")
        .select(*text, "kind", order.alias("place"), (F.col("end") - F.col("length")).alias("start"), "end")
    )

    linked = _link(placed, text, scope)
    spans = F.sort_array(F.collect_list(F.struct("start", "place", "kind", "end")))
    base = [F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in BASE]
    per_text = linked.groupBy(*text).agg(*base, spans.alias("found"))

    def listing(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    a, b = found.select(*text).alias("a"), per_text.alias("b")
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_hash") == F.col("b.text_hash"))
    return a.join(b, same, "left").select(
        "a.doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind in BASE],
        F.coalesce(listing(F.filter("found", lambda s: s["kind"].isin(*BASE))), F.lit("")).alias("base_spans"),
        F.coalesce(listing(F.col("found")), F.lit("")).alias("spans"),
    )


_MATCHES = "array<struct<kind:string,gap:int,length:int,counts:boolean>>"


def _link(placed: DataFrame, text: list[str], scope: int) -> DataFrame:
    """Keep base spans, and of the weak ones those that overlap none and have their complements within ``scope``.

    A complement lies beside the candidate: what overlaps it is the same text
    read in another way.  So starts and ends are sorted together, and the last
    end before a start and the first start after an end decide for each role.
    A text with very many parts costs a sort, not all pairs.
    """
    edges = placed.withColumn("opens", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "at", F.when(F.col("opens"), F.col("start")).otherwise(F.col("end"))
    )
    order = ["at", "opens", "place"]  # where one part ends and another starts, the end comes first
    before = Window.partitionBy(*text).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*text).orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)
    is_base, opens = F.col("kind").isin(*BASE), F.col("opens")
    near = {}
    for role in ("identifier", "secret", "endpoint"):
        has_role = F.col("kind").isin(*[kind for kind, k in KINDS.items() if k[3] == role])
        ended = F.max(F.when(has_role & ~opens, F.col("at"))).over(before)
        begins = F.min(F.when(has_role & opens, F.col("at"))).over(after)
        near[role] = F.when(opens, F.col("at") - ended <= scope).otherwise(begins - F.col("at") <= scope)
    # of the base spans that start before this one's end, does any end after its start?
    covered = F.when(~opens, F.max(F.when(is_base & opens, F.col("end"))).over(before) > F.col("start"))
    found = edges.select("*", covered.alias("covered"), *[column.alias(f"near_{role}") for role, column in near.items()])
    marks = ["covered", *[f"near_{role}" for role in near]]
    parts = found.groupBy(*placed.columns).agg(*[F.coalesce(F.bool_or(m), F.lit(False)).alias(m) for m in marks])
    keep = is_base
    for kind, needs in COMPLEMENTS.items():
        complete = reduce(lambda a, b: a & b, [reduce(lambda a, b: a | b, [F.col(f"near_{r}") for r in roles]) for roles in needs])
        keep = keep | ((F.col("kind") == kind) & ~F.col("covered") & complete)
    return parts.filter(keep).select(*placed.columns)
