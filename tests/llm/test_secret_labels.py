"""The labels that the secret scan is trained on."""

import hashlib

from burrow.llm import secret_scan
from burrow.llm.secret_labels import label, labelled_findings


def test_labels_of_known_forms_names_and_undecided_candidates(spark):
    key = "4f9d0c1be77a42d8a6b35e90c2d1f837"  # this and all other keys here are made up
    cases = [
        (f'token = "{key}"', True), (f'token="{key}"', True), (f'{{"api_key":"{key}"}}', True),
        ("password: made0up1made0up1", True), (f"Authorization: Bearer {key}", True),
        ("use AKIA" + "MADEUP0123456789 here", True), (f"see commit {key}", False),
        ("an extraordinarilylongword here", False), (f"and {key} alone", None),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.is_secret for r in label(secret_scan.candidates(docs)).collect()}
    assert got == {i: is_secret for i, (_, is_secret) in enumerate(cases)}


def scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.candidates(docs).cache()
    return {r.doc_id for r in secret_scan.judge(found, labelled_findings(found)).collect()}


def test_no_secrets_give_no_rows(spark):
    assert scan(spark, []) == set()
    assert scan(spark, ["plain words", None, "", "an extraordinarilylongword here"]) == set()


def test_precision_and_recall_on_unseen_keys(spark):
    # made-up keys; half stand after names that tell a secret, half after names that tell none
    keys = [hashlib.sha1(f"unseen {i}".encode()).hexdigest() for i in range(200)]
    texts = [f"set {'password' if i % 4 == 0 else 'api_key'} = {k} now" if i % 2 == 0 else f"see commit {k} for more"
             for i, k in enumerate(keys)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.candidates(docs).cache()
    # trained without these documents
    got = {r.doc_id for r in secret_scan.judge(found, labelled_findings(found.limit(0))).collect()}
    truth = set(range(0, 200, 2))
    assert len(got & truth) >= 0.95 * len(truth) and len(got & truth) >= 0.95 * len(got)
