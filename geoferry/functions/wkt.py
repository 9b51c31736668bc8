"""Well-known text (WKT) geometry as native Spark column expressions.

A parsed geometry is a flat struct that Parquet stores and that crosses into
Arrow kernels as plain numeric arrays::

    struct<kind:       string,         -- POINT, LINESTRING, POLYGON or a MULTI form
           srid:       int,
           valid:      boolean,        -- false when the text is not WKT
           empty:      boolean,
           xs:         array<double>,  -- every vertex, part by part, ring by ring
           ys:         array<double>,
           ring_sizes: array<int>,     -- vertices per ring (a line or point is one ring)
           part_rings: array<int>>     -- rings per part; ring 0 of a polygon part is its shell

Parsing never raises: text that does not follow the WKT grammar gives
``valid = false`` and null arrays.

Grammar checking avoids nested regex repetition (which recurses per
repetition in Java and overflows on long rings). Every coordinate pair is
replaced by a token and the nesting is collapsed level by level with flat
character-class runs, so the work is linear in the text length. Coordinates
are pulled out with ``regexp_extract_all`` and an array cast, with no lambda
per vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Geometry type keywords accepted, as they appear after upper-casing.
KINDS = ["POINT", "LINESTRING", "POLYGON", "MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON"]

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PAIR = _NUM + " " + _NUM


def normalize(text: Column) -> Column:
    """Upper-case, single-spaced WKT with no blanks around parentheses or commas."""
    t = F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.regexp_replace(t, r" ?([(),]) ?", "$1")


def _kind_of(norm: Column) -> Column:
    return F.regexp_extract(norm, r"^([A-Z]+)", 1)


def _body_of(norm: Column) -> Column:
    return F.regexp_replace(norm, r"^[A-Z]+ ?", "")


def _tokens(body: Column) -> Column:
    """The body with every coordinate pair replaced by ``P``."""
    return F.regexp_replace(body, _PAIR, "P")


def _skeleton_level(tokens: Column) -> Column:
    """Collapse a token body to one letter naming its nesting depth.

    ``(P,P)`` becomes ``b`` (a vertex list), ``((..),(..))`` becomes ``d``
    (a list of lists) and ``(((..)),((..)))`` becomes ``f``. Only whole
    parenthesised runs collapse, so anything not well nested keeps other
    characters and matches none of them.
    """
    s = F.regexp_replace(tokens, r"\(P[P,]*\)", "b")
    s = F.regexp_replace(s, r"\(b[b,]*\)", "d")
    return F.regexp_replace(s, r"\(d[d,]*\)", "f")


def _grammar_ok(kind: Column, body: Column, tokens: Column) -> Column:
    level = _skeleton_level(tokens)
    # Coordinates hold no letter but an exponent's E, so a P in the body isn't a marker.
    shaped = (~body.rlike("[A-DF-Z]") & tokens.rlike(r"^[(),P]+$")
              & ~tokens.rlike(r",,|\(,|,\)|\(\)|P\(|\)P|\)\(|PP"))
    grammar_ok = (
        F.when(kind == "POINT", shaped & (level == "b") & ~tokens.contains(","))
        .when(kind == "LINESTRING", shaped & (level == "b"))
        .when(kind.isin("POLYGON", "MULTILINESTRING"), shaped & (level == "d"))
        .when(kind == "MULTIPOINT", shaped & ((level == "b") | ((level == "d") & ~tokens.contains("P,"))))
        .when(kind == "MULTIPOLYGON", shaped & (level == "f"))
        .otherwise(F.lit(False))
    )
    return ((body == "EMPTY") & kind.isin(KINDS)) | grammar_ok


def _canonical(kind: Column, tokens: Column) -> Column:
    """Rewrite any kind's token body as multipolygon-shaped text (parts of
    rings of vertices). Points and lines become one ring per part."""
    return (
        F.when(kind.isin("POINT", "LINESTRING"), F.concat(F.lit("(("), tokens, F.lit("))")))
        .when(kind == "POLYGON", F.concat(F.lit("("), tokens, F.lit(")")))
        .when(kind == "MULTILINESTRING",
              F.concat(F.lit("("), F.regexp_replace(tokens, r"\),\(", ")),(("), F.lit(")")))
        .when(kind == "MULTIPOINT",
              F.concat(F.lit("((("), F.regexp_replace(F.regexp_replace(tokens, r"[()]", ""), ",", ")),(("),
                       F.lit(")))")))
        .otherwise(tokens))


def _geometry(text: Column, kind: Column, body: Column, valid: Column, canon: Column, srid: int) -> Column:
    is_empty = (body == "EMPTY") & valid
    usable = valid & ~is_empty

    def nums(k):
        return F.regexp_extract_all(body, F.lit(f"({_NUM}) ({_NUM})"), k).cast("array<double>")

    ring_sizes = F.transform(F.regexp_extract_all(canon, F.lit(r"\(([P,]+)\)"), 1),
                             lambda r: ((F.length(r) + 1) / 2).cast("int"))
    part_rings = F.transform(F.split(F.regexp_replace(canon, r"^\(\(\(|\)\)\)$", ""), r"\)\),\(\("),
                             lambda p: F.size(F.split(p, r"\),\(")))
    empty_d = F.array().cast("array<double>")
    empty_i = F.array().cast("array<int>")
    return F.when(text.isNull(), F.lit(None)).otherwise(F.struct(
        F.when(valid, kind).alias("kind"),
        F.lit(srid).alias("srid"),
        valid.alias("valid"),
        F.when(valid, is_empty).alias("empty"),
        F.when(is_empty, empty_d).when(usable, nums(1)).alias("xs"),
        F.when(is_empty, empty_d).when(usable, nums(2)).alias("ys"),
        F.when(is_empty, empty_i).when(usable, ring_sizes).alias("ring_sizes"),
        F.when(is_empty, empty_i).when(usable, part_rings).alias("part_rings"),
    ))


def with_parsed(df: DataFrame, text_col: str, out: str, srid: int = 3005) -> DataFrame:
    """Add column ``out`` holding the parsed geometry of WKT column ``text_col``.

    Keywords are case-insensitive and spacing is free. The SRID is a label:
    coordinates are never changed. Null text gives a null geometry. The work
    is staged over projections so no regular expression runs twice per row.

    The result is guarded by ``spark_partition_id()``, which is always true
    but non-deterministic: Catalyst never pushes a filter through a
    non-deterministic projection, so predicates on the geometry stay above the
    parse instead of having the whole parse inlined into each of them.
    """
    t = F.col(text_col)
    df = df.withColumn("_wkt_norm", normalize(t))
    df = (df.withColumn("_wkt_kind", _kind_of(F.col("_wkt_norm")))
          .withColumn("_wkt_body", _body_of(F.col("_wkt_norm"))))
    df = df.withColumn("_wkt_tok", _tokens(F.col("_wkt_body")))
    df = df.withColumn("_wkt_ok", _grammar_ok(F.col("_wkt_kind"), F.col("_wkt_body"), F.col("_wkt_tok")))
    df = df.withColumn("_wkt_canon", _canonical(F.col("_wkt_kind"), F.col("_wkt_tok")))
    geometry = _geometry(t, F.col("_wkt_kind"), F.col("_wkt_body"), F.col("_wkt_ok"), F.col("_wkt_canon"), srid)
    df = df.withColumn(out, F.when(F.spark_partition_id() >= 0, geometry))
    return df.drop("_wkt_norm", "_wkt_kind", "_wkt_body", "_wkt_tok", "_wkt_ok", "_wkt_canon")


def is_usable(geom: Column) -> Column:
    """True for a parsed, non-empty geometry."""
    return geom.isNotNull() & geom["valid"] & ~geom["empty"]


def num_parts(geom: Column) -> Column:
    return F.size(geom["part_rings"])


def num_rings(geom: Column) -> Column:
    """Polygon rings including holes; zero for points and lines."""
    return F.when(geom["kind"].isin("POLYGON", "MULTIPOLYGON"), F.size(geom["ring_sizes"])).otherwise(F.lit(0))


def num_holes(geom: Column) -> Column:
    """Interior rings over all polygons."""
    return F.when(geom["kind"].isin("POLYGON", "MULTIPOLYGON"),
                  F.size(geom["ring_sizes"]) - F.size(geom["part_rings"])).otherwise(F.lit(0))


def num_points(geom: Column) -> Column:
    return F.size(geom["xs"])


def bbox(geom: Column) -> Column:
    """struct<xmin, ymin, xmax, ymax>; null fields for an empty geometry."""
    return F.struct(F.array_min(geom["xs"]).alias("xmin"), F.array_min(geom["ys"]).alias("ymin"),
                    F.array_max(geom["xs"]).alias("xmax"), F.array_max(geom["ys"]).alias("ymax"))


def with_shape_problem(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add the first problem that makes a WKT shape unusable, or null when fine.

    In order: ``unparsable`` (not WKT), ``too_few_points`` (a polygon ring under
    four points or a line under two), ``unclosed_ring`` (a ring whose first and
    last points differ), ``empty`` (parses but has no points). Null text is not
    a problem here. Works on the text alone, ring by ring, so reports over many
    shapes stay cheap to filter.
    """
    t = F.col(text_col)
    df = df.withColumn("_wkt_norm", normalize(t))
    df = (df.withColumn("_wkt_kind", _kind_of(F.col("_wkt_norm")))
          .withColumn("_wkt_body", _body_of(F.col("_wkt_norm"))))
    df = df.withColumn("_wkt_tok", _tokens(F.col("_wkt_body")))
    kind, body = F.col("_wkt_kind"), F.col("_wkt_body")
    df = (df.withColumn("_wkt_ok", _grammar_ok(kind, body, F.col("_wkt_tok")))
          .withColumn("_wkt_rings", F.regexp_extract_all(body, F.lit(r"\(([^()]*)\)"), 1)))
    rings = F.col("_wkt_rings")
    polygonal = kind.isin("POLYGON", "MULTIPOLYGON")
    lineal = kind.isin("LINESTRING", "MULTILINESTRING")

    def pair(r, k):
        xy = F.split(F.element_at(F.split(r, ","), k), " ")
        return F.struct(xy.getItem(0).try_cast("double"), xy.getItem(1).try_cast("double"))

    too_few = ((polygonal & F.exists(rings, lambda r: F.size(F.split(r, ",")) < 4))
               | (lineal & F.exists(rings, lambda r: F.size(F.split(r, ",")) < 2)))
    unclosed = polygonal & F.exists(rings, lambda r: pair(r, 1) != pair(r, -1))
    problem = (F.when(t.isNull(), F.lit(None))
               .when(~F.col("_wkt_ok"), F.lit("unparsable"))
               .when(too_few, F.lit("too_few_points"))
               .when(unclosed, F.lit("unclosed_ring"))
               .when(body == "EMPTY", F.lit("empty")))
    df = df.withColumn(out, F.when(F.spark_partition_id() >= 0, problem))
    return df.drop("_wkt_norm", "_wkt_kind", "_wkt_body", "_wkt_tok", "_wkt_ok", "_wkt_rings")


def _offsets(sizes: Column) -> Column:
    """0-based start offsets of consecutive runs with the given sizes."""
    return F.aggregate(sizes, F.array().cast("array<int>"), lambda acc, n: F.concat(acc, F.array(
        F.when(F.size(acc) == 0, F.lit(0)).otherwise(
            F.element_at(acc, -1) + F.element_at(sizes, F.size(acc))))))


def with_wkt(df: DataFrame, geom: str, out: str) -> DataFrame:
    """Add WKT text rendered from a parsed geometry (upper-case keywords, full
    double precision), e.g. after its coordinates were transformed."""
    g = F.col(geom)
    df = df.withColumn("_wv", F.transform(F.arrays_zip(g["xs"], g["ys"]), lambda v: F.concat_ws(
        " ", v.getField("xs").cast("string"), v.getField("ys").cast("string"))))
    df = df.withColumn("_wro", _offsets(g["ring_sizes"])).withColumn("_wpo", _offsets(g["part_rings"]))
    rings = F.transform(F.sequence(F.lit(1), F.size(g["ring_sizes"])), lambda i: F.concat(
        F.lit("("), F.array_join(F.slice(F.col("_wv"), F.element_at(F.col("_wro"), i) + 1,
                                         F.element_at(g["ring_sizes"], i)), ","), F.lit(")")))
    df = df.withColumn("_wrt", F.when(F.size(g["ring_sizes"]) > 0, rings).otherwise(
        F.array().cast("array<string>")))
    polys = F.transform(F.sequence(F.lit(1), F.size(g["part_rings"])), lambda i: F.concat(
        F.lit("("), F.array_join(F.slice(F.col("_wrt"), F.element_at(F.col("_wpo"), i) + 1,
                                         F.element_at(g["part_rings"], i)), ","), F.lit(")")))
    kind = g["kind"]
    body = (F.when(kind.isin("POINT", "LINESTRING"), F.element_at(F.col("_wrt"), 1))
            .when(kind == "MULTIPOLYGON", F.concat(F.lit("("), F.array_join(polys, ","), F.lit(")")))
            .otherwise(F.concat(F.lit("("), F.array_join(F.col("_wrt"), ","), F.lit(")"))))
    text = (F.when(g.isNull() | ~g["valid"], F.lit(None))
            .when(g["empty"], F.concat(kind, F.lit(" EMPTY")))
            .otherwise(F.concat(kind, F.lit(" "), body)))
    return df.withColumn(out, text).drop("_wv", "_wro", "_wpo", "_wrt")


def with_coordinates(geom: Column, xs: Column, ys: Column) -> Column:
    """The same geometry with its coordinate arrays replaced."""
    return F.struct(geom["kind"].alias("kind"), geom["srid"].alias("srid"), geom["valid"].alias("valid"),
                    geom["empty"].alias("empty"), xs.alias("xs"), ys.alias("ys"),
                    geom["ring_sizes"].alias("ring_sizes"), geom["part_rings"].alias("part_rings"))
