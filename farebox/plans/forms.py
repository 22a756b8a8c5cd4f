"""Patient answers decoded from serialized booking forms, against what the invoice cuts out of them.

Invoices cut answers at fixed marks, so quotes inside an answer, or a form with fewer
answers than usual, give wrong patients.  Here the form is read by its byte lengths.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from farebox.functions import fields as fx
from farebox.plans.invoice import billable_attributes, load_inputs

_LENGTH = re.compile(rb's:([0-9]+):"')
_NUMBER = re.compile(rb"i:-?[0-9]+;")


def _text(form: bytes, at: int) -> tuple[bytes, int] | None:
    """The string that starts at ``at`` and the place behind it."""
    length = _LENGTH.match(form, at)
    if not length or len(length[1]) > 10:
        return None
    end = length.end() + int(length[1])
    return (form[length.end():end], end + 2) if form[end:end + 2] == b'";' else None


def form_answers(text: str | None) -> list[str] | None:
    """The answer of each form element, '' for one without; None if the text is no form with answers.

    A form is ``a:N:{...}`` with N elements ``i:<k>;a:12:{...}`` in order, which hold pairs of
    a member's name and value up to their ``}``; the answer is the string value of ``value``.
    """
    form = (text or "").encode()
    opening = re.match(rb"a:([1-9][0-9]{0,8}):\{", form)
    if not opening:
        return None
    at, answers = opening.end(), []
    while form[at:at + 1] != b"}":
        element = f"i:{len(answers)};a:12:{{".encode()
        if not form.startswith(element, at):
            return None
        at, answer = at + len(element), b""
        while form[at:at + 1] != b"}":
            name = _text(form, at)
            value = name and _text(form, name[1])
            number = name and not value and _NUMBER.match(form, name[1])
            if not value and not number:
                return None
            if value and name[0] == b"value":
                answer = value[0]
            at = value[1] if value else number.end()
        at += 1
        answers.append(answer.decode(errors="replace"))
    return answers if at + 1 == len(form) and len(answers) == int(opening[1]) else None


def _answers(forms: pd.Series) -> pd.Series:
    return forms.map(form_answers)


def misread(billable: DataFrame) -> DataFrame:
    """Bookings whose invoice shows another name, birth date or record number than their form holds."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    form = F.col("form_element_field")
    read = billable.where(~fx.is_missing(form)).select(
        "ID", fx.patient_name(form).alias("Patient_Name"), fx.form_answer(form, 2).alias("dob_value"),
        fx.form_answer(form, 3).alias("CSN_MRN"), pandas_udf(_answers, "array<string>")(form).alias("answers"),
    )
    answer = lambda k: F.coalesce(F.get("answers", F.lit(k)), F.lit(""))
    told = {"Patient_Name": ("true_name", F.trim(F.concat(answer(0), F.lit(" "), answer(1)))), "dob_value": ("true_dob", answer(2)), "CSN_MRN": ("true_csn_mrn", answer(3))}
    columns = [c for name, (true_name, value) in told.items() for c in (F.col(name), value.alias(true_name))]
    decoded = read.where(F.col("answers").isNotNull()).select("ID", *columns)
    return decoded.where("Patient_Name != true_name or dob_value != true_dob or CSN_MRN != true_csn_mrn")


def run_misread_patient_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with a wrongly cut patient field, beside the answers really given."""
    return misread(billable_attributes(*load_inputs(spark, tables_dir)))
