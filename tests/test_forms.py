"""Patient answers read by their lengths, against the ones cut out at fixed marks.

All patients are made up for the tests.
"""

from __future__ import annotations

from farebox.plans import forms, invoice
from golden import form


def test_forms_are_read_by_length():
    answers = ["Zoë", 'a";}i:1;a:12:{', "", "😀\n", "}"]
    assert forms.form_answers(form(*answers)) == answers
    text = form("Ann", "Lee")
    broken = [None, "", "a:0:{}", text[:-1], text + " ", text.replace("a:2:", "a:3:"), text.replace("i:1;a:12", "i:2;a:12"), text.replace("s:3:\"Ann", "s:4:\"Ann"), "a:1:{i:0;a:12:{d:1;d:2;}}", "a:1:{i:0;a:12:{"]
    assert [forms.form_answers(b) for b in broken] == [None] * len(broken)
    assert forms.form_answers('a:2:{i:0;a:12:{s:5:"value";i:7;}i:1;a:12:{}}') == ["", ""]


def test_wrongly_cut_fields_are_listed(spark):
    texts = [form("Ann", "Lee", "d", "M1", "x"), form('James "Mae"', "Ibarra", "d", "M1", "x"), form("Ann", "Lee", "d", "M1"), None, "a:0:{}", form(" Ann ", "Lee ", "d", "M1", "x"), "a:1:{"]
    billable = spark.createDataFrame(list(enumerate(texts)), "ID long, form_element_field string")
    got = {r.ID: r for r in forms.misread(billable).collect()}
    assert set(got) == {1, 2}
    assert (got[1].Patient_Name, got[1].true_name) == ("Ibarra", 'James "Mae" Ibarra')
    assert (got[2].CSN_MRN, got[2].true_csn_mrn) == (";}}", "M1")


def test_site_rows_differ_from_the_invoice_in_some_field(spark, sf001):
    cut = {r.ID: tuple(r)[1:] for r in invoice.run_patient_fields(spark, sf001).collect()}
    rows = forms.run_misread_patient_fields(spark, sf001).collect()
    assert rows
    for r in rows:
        assert cut[r.ID] == (r.Patient_Name, r.dob_value, r.CSN_MRN) != (r.true_name, r.true_dob, r.true_csn_mrn)
