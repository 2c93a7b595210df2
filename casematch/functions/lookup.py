"""Address-service answers: from a raw call to a parcel and an outcome.

A call is (http_status, body). The service answers 200 with a JSON object
holding a ``features`` array; only the first feature's
``properties.opa_account_num`` is used. Outcomes:

* ``ok``: the first feature carries a parcel text.
* ``not_found``: HTTP 404, an object without ``features``, an empty array,
  a first feature without ``properties`` or without the key, or a JSON null
  parcel (stored as null, every other miss as ``''``).
* ``error``: no response, any other status, a body that is not a JSON object,
  ``features`` null or not an array, or ``properties`` null.

Bodies are parsed once into a VARIANT and probed with JVM-side path lookups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _kind(v: Column) -> Column:
    """Top-level JSON kind of a variant: OBJECT, ARRAY, STRING, ..., or NULL."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def parsed_lookup(http_status: Column | str, body: Column | str) -> Column:
    """STRUCT<opa_account_num STRING, lookup_status STRING> for one call."""
    status = _col(http_status)
    # The one-element array binds the parsed list, so each body is parsed once.
    return F.when(status == 200, F.transform(F.array(_listed(body)), _answer)[0]).otherwise(
        _outcome(F.lit(""), F.when(status == 404, "not_found").otherwise("error")))


BODY_END = "end of body"


def _listed(body: Column | str) -> Column:
    """The parsed list of a body and the end mark.

    The parser ignores what follows a complete value; in this list the mark
    must come second and last, which it only does after a body that ends where
    its value does.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(f',"{BODY_END}"]')))


def _is_whole(listed: Column) -> Column:
    return F.coalesce((F.try_variant_get(listed, "$[1]", "string") == BODY_END)
                      & (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 2), F.lit(False))


def _outcome(parcel: Column, outcome: Column | str) -> Column:
    return F.struct(parcel.cast("string").alias("opa_account_num"),
                    (F.lit(outcome) if isinstance(outcome, str) else outcome).alias("lookup_status"))


def _answer(listed: Column) -> Column:
    """Parcel and outcome of a 200 answer, from the parsed list of its body and the end mark."""
    whole = _is_whole(listed)
    v = F.try_variant_get(listed, "$[0]", "variant")
    feats = F.try_variant_get(listed, "$[0].features", "variant")
    first = F.try_variant_get(listed, "$[0].features[0]", "variant")
    props = F.try_variant_get(listed, "$[0].features[0].properties", "variant")
    parcel_v = F.try_variant_get(listed, "$[0].features[0].properties.opa_account_num", "variant")
    parcel_txt = F.try_variant_get(listed, "$[0].features[0].properties.opa_account_num", "string")
    n_feats = F.size(F.try_variant_get(listed, "$[0].features", "array<variant>"))

    out, empty = _outcome, F.lit("")
    null = F.lit(None).cast("string")
    return (
        F.when(~whole | v.isNull() | (_kind(v) != "OBJECT"), out(empty, "error"))
        .when(feats.isNull(), out(empty, "not_found"))
        .when(_kind(feats) != "ARRAY", out(empty, "error"))
        .when(n_feats == 0, out(empty, "not_found"))
        .when(first.isNull() | (_kind(first) != "OBJECT"), out(empty, "not_found"))
        .when(props.isNull(), out(empty, "not_found"))
        .when(F.is_variant_null(props), out(empty, "error"))
        .when(parcel_v.isNull(), out(empty, "not_found"))
        .when(F.is_variant_null(parcel_v), out(null, "not_found"))
        .when(parcel_txt.isNull(), out(F.to_json(parcel_v), "ok"))
        .otherwise(out(parcel_txt, "ok"))
    )


def lookup_parcel(http_status: Column | str, body: Column | str) -> Column:
    """The parcel a call yields: text, ``''`` for a miss or failure, null for JSON null."""
    return parsed_lookup(http_status, body)["opa_account_num"]


def lookup_status(http_status: Column | str, body: Column | str) -> Column:
    """``ok``, ``not_found`` or ``error`` for a call."""
    return parsed_lookup(http_status, body)["lookup_status"]


def candidate_parcels(http_status: Column | str, body: Column | str) -> Column:
    """All candidate parcel texts of a 200 answer, in array order.

    Features without the key or with a JSON null parcel are skipped. Null when
    the call is not a 200 answer with a JSON object holding a features array.
    """
    def texts(listed: Column) -> Column:
        features = F.try_variant_get(listed, "$[0].features", "array<variant>")
        found = F.transform(features, lambda x: F.try_variant_get(x, "$.properties.opa_account_num", "string"))
        is_object = _kind(F.try_variant_get(listed, "$[0]", "variant")) == "OBJECT"
        return F.when(_is_whole(listed) & is_object, F.filter(found, lambda t: t.isNotNull()))

    return F.when(_col(http_status) == 200, F.transform(F.array(_listed(body)), texts)[0])
