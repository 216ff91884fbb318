"""Synthetic JSON messages from a field spec.

A spec is a table of fields (``template_id, field_path, kind, ...``). Each
row becomes a Spark ``Column`` whose value is drawn from a hash of the seed,
the sequence number and the field path, so generation is repeatable and
independent of partitioning and task retries. ``to_json`` leaves out null
fields, which is how a field is made absent for its ``null_share`` of rows.

Kinds: constant, sequence, int_range, decimal_range, choice, boolean, uuid,
timestamp_range, struct (its fields are ``<path>.<child>``) and array (a
length in ``[int_lo, int_hi]`` of elements drawn from ``choices``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.times import utc_text

KNOWN_KINDS = (
    "constant",
    "uuid",
    "sequence",
    "int_range",
    "decimal_range",
    "choice",
    "boolean",
    "timestamp_range",
    "struct",
    "array",
)

_TWO_53 = float(1 << 53)


@dataclass(frozen=True)
class FieldSpec:
    field_path: str
    kind: str
    int_lo: int | None = None
    int_hi: int | None = None
    dec_lo: float | None = None
    dec_hi: float | None = None
    choices: tuple[str, ...] | None = None
    constant: str | None = None
    ts_lo: int | None = None
    ts_hi: int | None = None
    null_share: float = 0.0

    @staticmethod
    def from_row(r) -> "FieldSpec":
        """From a spec row whose ``ts_lo``/``ts_hi`` are epoch microseconds (see ``spec_rows``)."""
        return FieldSpec(
            r["field_path"],
            r["kind"],
            r["int_lo"],
            r["int_hi"],
            r["dec_lo"],
            r["dec_hi"],
            tuple(r["choices"]) if r["choices"] is not None else None,
            r["constant"],
            r["ts_lo"],
            r["ts_hi"],
            float(r["null_share"] or 0.0),
        )


def spec_rows(specs: DataFrame) -> DataFrame:
    """Spec rows with time bounds as epoch microseconds, so no driver time zone is involved."""
    return specs.withColumn("ts_lo", F.unix_micros("ts_lo")).withColumn("ts_hi", F.unix_micros("ts_hi"))


def spec_problem(f: FieldSpec, duplicate: bool = False) -> str | None:
    """First problem of a field spec: unknown_kind, missing_param, bad_range, duplicate_path."""
    if f.kind not in KNOWN_KINDS:
        return "unknown_kind"
    need = {
        "constant": [f.constant],
        "sequence": [f.int_lo],
        "int_range": [f.int_lo, f.int_hi],
        "array": [f.int_lo, f.int_hi, f.choices or None],
        "decimal_range": [f.dec_lo, f.dec_hi],
        "choice": [f.choices or None],
        "timestamp_range": [f.ts_lo, f.ts_hi],
    }.get(f.kind, [])
    if any(v is None for v in need):
        return "missing_param"
    if f.kind in ("int_range", "array") and f.int_lo > f.int_hi:
        return "bad_range"
    if f.kind == "decimal_range" and f.dec_lo > f.dec_hi:
        return "bad_range"
    if f.kind == "timestamp_range" and not f.ts_lo < f.ts_hi:
        return "bad_range"
    if duplicate:
        return "duplicate_path"
    return None


def uniform(seed: int, seq: Column, path: str, salt: str = "") -> Column:
    """A value in [0, 1) from a hash of seed, sequence number, path and salt."""
    h = F.xxhash64(F.lit(int(seed)), seq, F.lit(path), F.lit(salt))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def _pick(u: Column, lo: int, hi: int) -> Column:
    return (F.lit(int(lo)) + F.floor(u * F.lit(int(hi) - int(lo) + 1))).cast("bigint")


def _uuid(seed: int, seq: Column, path: str) -> Column:
    """A lower-case version-4-shaped UUID from two 64-bit hashes of seed, sequence and path."""
    h1 = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(int(seed)), seq, F.lit(path), F.lit("uuid-hi"))), 16, "0"))
    h2 = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(int(seed)), seq, F.lit(path), F.lit("uuid-lo"))), 16, "0"))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h2, 1, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h1, 1, 8), F.lit("-"),
        F.substring(h1, 9, 4), F.lit("-4"),
        F.substring(h1, 14, 3), F.lit("-"),
        variant, F.substring(h2, 2, 3), F.lit("-"),
        F.substring(h2, 5, 12),
    )


def _value(f: FieldSpec, seed: int, seq: Column, children: dict[str, list[FieldSpec]]) -> Column:
    u = uniform(seed, seq, f.field_path)
    if f.kind == "constant":
        return F.lit(f.constant)
    if f.kind == "sequence":
        return (F.lit(int(f.int_lo)) + seq).cast("bigint")
    if f.kind == "int_range":
        return _pick(u, f.int_lo, f.int_hi)
    if f.kind == "decimal_range":
        return F.lit(float(f.dec_lo)) + u * F.lit(float(f.dec_hi) - float(f.dec_lo))
    if f.kind == "choice":
        return F.element_at(F.array(*[F.lit(c) for c in f.choices]), (F.floor(u * len(f.choices)) + 1).cast("int"))
    if f.kind == "boolean":
        return u < F.lit(0.5)
    if f.kind == "uuid":
        return _uuid(seed, seq, f.field_path)
    if f.kind == "timestamp_range":
        lo, hi = int(f.ts_lo), int(f.ts_hi)
        return utc_text(F.timestamp_micros(F.lit(lo) + F.floor(u * F.lit(hi - lo)).cast("bigint")))
    if f.kind == "array":
        n = _pick(u, f.int_lo, f.int_hi)
        elems = [
            F.element_at(
                F.array(*[F.lit(c) for c in f.choices]),
                (F.floor(uniform(seed, seq, f.field_path, f"e{i}") * len(f.choices)) + 1).cast("int"),
            )
            for i in range(int(f.int_hi))
        ]
        return F.slice(F.array(*elems), 1, n.cast("int")) if elems else F.array().cast("array<string>")
    if f.kind == "struct":
        return _struct(children.get(f.field_path, []), seed, seq, children)
    raise ValueError(f"unknown kind {f.kind!r} for {f.field_path}")


def _field(f: FieldSpec, seed: int, seq: Column, children: dict[str, list[FieldSpec]]) -> Column:
    v = _value(f, seed, seq, children)
    if f.null_share > 0:
        v = F.when(uniform(seed, seq, f.field_path, "present") >= F.lit(f.null_share), v)
    return v.alias(f.field_path.rsplit(".", 1)[-1])


def _struct(fields: Sequence[FieldSpec], seed: int, seq: Column, children: dict[str, list[FieldSpec]]) -> Column:
    return F.struct(*[_field(f, seed, seq, children) for f in fields])


def validate_spec(fields: Sequence[FieldSpec]) -> None:
    paths = [f.field_path for f in fields]
    problems = []
    for f in fields:
        p = spec_problem(f, paths.count(f.field_path) > 1)
        if p:
            problems.append(f"{f.field_path}: {p}")
    if problems:
        raise ValueError("invalid field spec: " + "; ".join(problems))


def distinct_fields(fields: Sequence[FieldSpec]) -> list[FieldSpec]:
    """Drop exact repeats of a field spec, keeping the first; differing repeats stay (and fail validation)."""
    seen = set()
    out = []
    for f in fields:
        if f not in seen:
            seen.add(f)
            out.append(f)
    return out


def payload_column(fields: Sequence[FieldSpec], seed: int, seq: Column) -> Column:
    """The JSON object text for one sequence number; absent fields are left out."""
    fields = distinct_fields(fields)
    validate_spec(fields)
    children: dict[str, list[FieldSpec]] = {}
    top = []
    for f in fields:
        if "." in f.field_path:
            children.setdefault(f.field_path.rsplit(".", 1)[0], []).append(f)
        else:
            top.append(f)
    return F.to_json(_struct(top, seed, seq, children))


def generate_json(seq_df: DataFrame, fields: Sequence[FieldSpec], seed: int, seq_col: str = "seq") -> DataFrame:
    """Add ``payload``, the generated JSON text, to each row of a sequence."""
    return seq_df.withColumn("payload", payload_column(fields, seed, F.col(seq_col)))
