"""Checking JSON drafts against an Avro writer schema, inside the JVM.

A draft conforms when an Avro writer could write it with the schema: absent
fields take their defaults, fields without a default must be present, NULL
is allowed only where the type's union holds "null", there is no type
coercion (strings must be JSON strings, ints JSON integers without fraction
in 32 bits, doubles any JSON number) and enum values must be exact symbols.
Unknown fields are ignored.

The checks are generated from the schema as Spark expressions over the
parsed VARIANT of the payload, so no row goes through Python. A typed
DataFrame could not tell an absent field from an explicit null; the variant
can: an absent path is SQL NULL, a JSON null has the variant type VOID.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions import avro

# Problem kinds, as reported.
ABSENT, NULL, WRONG_TYPE, BAD_SYMBOL, UNPARSABLE = "absent", "null", "wrong_type", "bad_symbol", "unparsable"
PAYLOAD_FIELD = "(payload)"

_NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT")


def _col_names(path: tuple[str, ...]) -> tuple[str, str]:
    base = "__".join(path)
    return f"_v_{base}", f"_k_{base}"


def _resolve(schema: Any, names: dict) -> Any:
    if isinstance(schema, str) and schema not in avro._PRIMITIVES:
        return names[schema]
    if isinstance(schema, dict) and schema.get("type") in avro._PRIMITIVES and len(schema) == 1:
        return schema["type"]
    return schema


def _collect_names(schema: Any, names: dict) -> None:
    if isinstance(schema, list):
        for s in schema:
            _collect_names(s, names)
    elif isinstance(schema, dict):
        if schema.get("name") and schema.get("type") in ("record", "enum", "fixed"):
            names[schema["name"]] = schema
        for f in schema.get("fields", []):
            _collect_names(f["type"], names)
        for key in ("items", "values"):
            if key in schema:
                _collect_names(schema[key], names)


def _record_of(schema: Any, names: dict) -> dict | None:
    """The record schema a field holds (directly or as a union branch), if any."""
    schema = _resolve(schema, names)
    if isinstance(schema, list):
        for s in schema:
            r = _record_of(s, names)
            if r is not None:
                return r
        return None
    if isinstance(schema, dict) and schema.get("type") == "record":
        return schema
    return None


def _stages(record: dict, names: dict, parent: tuple[str, ...] = ()) -> list[dict[str, Column]]:
    """Columns holding each field's variant and its kind, one stage per nesting level."""
    src = F.col("_v") if not parent else F.col(_col_names(parent)[0])
    stage: dict[str, Column] = {}
    deeper: list[dict[str, Column]] = []
    for f in record["fields"]:
        path = (*parent, f["name"])
        vname, kname = _col_names(path)
        stage[vname] = F.try_variant_get(src, f"$.{f['name']}", "variant")
        sub = _record_of(f["type"], names)
        if sub is not None:
            for i, st in enumerate(_stages(sub, names, path)):
                if i < len(deeper):
                    deeper[i].update(st)
                else:
                    deeper.append(st)
    kinds = {_col_names((*parent, f["name"]))[1]: F.schema_of_variant(F.col(_col_names((*parent, f["name"]))[0]))
             for f in record["fields"]}
    return [stage, kinds, *deeper]


def _fits(path: tuple[str, ...], schema: Any, names: dict) -> tuple[Column, Column]:
    """(fits, problem if not) for a present, non-null JSON value at ``path``."""
    vname, kname = _col_names(path)
    v, kind = F.col(vname), F.col(kname)
    schema = _resolve(schema, names)
    if isinstance(schema, list):
        ok = F.lit(False)
        for s in schema:
            if s != "null":
                ok = ok | _fits(path, s, names)[0]
        return ok, F.lit(WRONG_TYPE)
    t = schema if isinstance(schema, str) else schema["type"]
    if t in ("string", "bytes"):
        return kind == "STRING", F.lit(WRONG_TYPE)
    if t in ("double", "float"):
        return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL"), F.lit(WRONG_TYPE)
    if t in ("int", "long"):
        lo, hi = (-(2**31), 2**31 - 1) if t == "int" else (-(2**63), 2**63 - 1)
        value = F.try_variant_get(v, "$", "bigint")
        return (kind == "BIGINT") & value.between(lo, hi), F.lit(WRONG_TYPE)
    if t == "boolean":
        return kind == "BOOLEAN", F.lit(WRONG_TYPE)
    if t == "enum":
        text = F.try_variant_get(v, "$", "string")
        return (kind == "STRING") & text.isin(*schema["symbols"]), F.lit(BAD_SYMBOL)
    if t == "record":
        problem = _first_problem(path, schema, names)
        is_object = kind.startswith("OBJECT")
        return is_object & problem.isNull(), F.when(~is_object, F.lit(WRONG_TYPE)).otherwise(problem)
    if t in ("array", "map"):
        return kind.startswith("ARRAY" if t == "array" else "OBJECT"), F.lit(WRONG_TYPE)
    return F.lit(False), F.lit(WRONG_TYPE)


def _nullable(schema: Any, names: dict) -> bool:
    schema = _resolve(schema, names)
    return schema == "null" or (isinstance(schema, list) and "null" in schema)


def _field_problem(parent: tuple[str, ...], field: dict, names: dict) -> Column:
    """Problem kind of one field of a record value, or NULL."""
    path = (*parent, field["name"])
    vname, kname = _col_names(path)
    fits, problem = _fits(path, field["type"], names)
    absent = F.lit(None).cast("string") if "default" in field else F.lit(ABSENT)
    is_null = F.lit(None).cast("string") if _nullable(field["type"], names) else F.lit(NULL)
    return F.when(F.col(vname).isNull(), absent).when(F.col(kname) == "VOID", is_null).when(~fits, problem)


def _first_problem(parent: tuple[str, ...], record: dict, names: dict) -> Column:
    """Problem kind of the first offending field of a record, in field order."""
    return F.coalesce(*[_field_problem(parent, f, names) for f in record["fields"]], F.lit(None).cast("string"))


def _typed(path: tuple[str, ...], schema: Any, names: dict, default: Any = None, has_default: bool = False) -> Column:
    """The value at ``path`` converted to its Spark type; the default when absent."""
    v = F.col(_col_names(path)[0]) if path else F.col("_v")
    schema = _resolve(schema, names)
    if isinstance(schema, list):
        rest = [s for s in schema if s != "null"]
        inner = _typed(path, rest[0], names) if len(rest) == 1 else F.lit(None)
        return _with_default(v, inner, default, has_default)
    t = schema if isinstance(schema, str) else schema["type"]
    if t == "record":
        parts = [
            _typed((*path, f["name"]), f["type"], names, f.get("default"), "default" in f).alias(f["name"])
            for f in schema["fields"]
        ]
        inner = F.when(v.isNotNull(), F.struct(*parts))
    else:
        target = "string" if t == "enum" else avro.spark_type(schema, dict(names)).simpleString()
        inner = F.try_variant_get(v, "$", target)
    return _with_default(v, inner, default, has_default)


def _with_default(v: Column, inner: Column, default: Any, has_default: bool) -> Column:
    if not has_default or default is None or isinstance(default, dict):
        return inner
    return F.when(v.isNull(), F.lit(default)).otherwise(inner)


def _computed_once(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pass ``cols`` through a one-row generator so later filters cannot inline them."""
    rest = [c for c in df.columns if c not in cols]
    wrapped = df.select(*rest, F.explode(F.array(F.struct(*cols))).alias("_once"))
    return wrapped.select(*rest, *[F.col(f"_once.{c}").alias(c) for c in cols])


def check_drafts(drafts: DataFrame, schema_text: str, *, payload: str = "payload", key_field: str | None = "trader_id") -> DataFrame:
    """Add the verdict of the writer schema for each JSON draft.

    Added columns: ``problem_field`` and ``problem`` (both NULL for a
    conforming draft; '(payload)'/'unparsable' when the payload is not a
    JSON object; otherwise the first field in schema order with a problem,
    nested problems reported under the top-level field), ``record`` (the
    typed record with defaults filled, NULL unless conforming) and, with
    ``key_field``, ``message_key``: that field's text when it is a JSON
    string, 'UNKNOWN' when absent, else NULL (taken before defaults apply).
    ``payload_is_object`` tells whether the payload parsed as a JSON object.
    """
    schema = avro.parse_schema(schema_text)
    names: dict = {}
    _collect_names(schema, names)
    # Parse once, in a generator: filters on the verdict cannot be pushed below
    # it, so the optimizer never inlines the parse into each reference.
    # The parser ignores text after the first value. Inside an array, followed by
    # a mark that no payload can hold, only a single whole value is accepted.
    # Of a repeated key the last value counts, as in most JSON readers.
    drafts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.md5(F.col(payload))
    marked = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(',"'), mark, F.lit('"]')))
    out = drafts.select("*", F.explode(F.array(marked)).alias("_v"))
    whole = F.try_variant_get("_v", "$[1]", "string") == mark
    out = out.select(*drafts.columns, F.explode(F.array(F.when(whole, F.try_variant_get("_v", "$[0]", "variant")))).alias("_v"))
    out = out.withColumn("_is_object", F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False)))
    for stage in _stages(schema, names):
        out = out.withColumns(stage)
    out = _computed_once(out, [c for c in out.columns if c.startswith(("_v_", "_k_"))] + ["_is_object"])
    # One column per field's problem, so the verdict below refers to columns
    # instead of repeating the field checks.
    fields = [f["name"] for f in schema["fields"]]
    out = out.withColumns({f"_p_{f['name']}": _field_problem((), f, names) for f in schema["fields"]})
    problem_field = F.coalesce(*[F.when(F.col(f"_p_{n}").isNotNull(), F.lit(n)) for n in fields])
    problem = F.coalesce(*[F.col(f"_p_{n}") for n in fields])
    out = out.withColumns(
        {
            "problem_field": F.when(~F.col("_is_object"), F.lit(PAYLOAD_FIELD)).otherwise(problem_field),
            "problem": F.when(~F.col("_is_object"), F.lit(UNPARSABLE)).otherwise(problem),
        }
    )
    out = out.withColumn("record", F.when(F.col("problem").isNull(), _typed((), schema, names)))
    if key_field:
        vname, kname = _col_names((key_field,))
        key = F.when(F.col(vname).isNull(), F.lit("UNKNOWN")).when(
            F.col(kname) == "STRING", F.try_variant_get(F.col(vname), "$", "string")
        )
        out = out.withColumn("message_key", F.when(F.col("_is_object"), key))
    out = out.withColumnRenamed("_is_object", "payload_is_object")
    helpers = [c for c in out.columns if c.startswith(("_v", "_k_", "_p_"))]
    return out.drop(*helpers)
