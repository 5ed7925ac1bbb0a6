"""The pseudonymised copy; all people, addresses and the secret are made up for the test."""

from auditlens.plans.exports import pseudonymised_copy_job
from auditlens.plans.tables import raw
from auditlens.sinks.pseudonyms import possible_addresses, pseudonym_of, pseudonymised
from tests.rows import event, frame

SECRET = "made-up secret"


def test_addresses_are_found_at_word_ends():
    assert "o'hara@x.com" in possible_addresses("user 'o'hara@x.com'.")
    assert "bob@x.com" in possible_addresses("{bob@x.com}")
    assert "bob@x.com" not in possible_addresses("notbob@x.com bob@x.community")
    assert possible_addresses("@ a@ @b.c") == set()


def test_people_and_addresses_get_pseudonyms(spark):
    p = pseudonym_of(SECRET)
    at = "2024-01-01 10:00:00"
    rows = [
        event(at, event_id="a", email="bob@x.com", ip="10.0.0.1", error="bob@x.com, notbob@x.com and eve@y.org: no",
              params={"path": "/Users/bob@x.com/of bob@x.com", "other": "/Users/eve@y.org", "ip": "10.0.0.1", "none": None}),
        event(at, event_id="b", email="Bob@x.com ", ip="", params={"path": "/Users/al/x", "name": "al"}),
        event(at, event_id="c", email="System-User", ip=None, error="for Bob@x.com"),
        event(at, event_id="c", email="System-User", ip=None, error="for Bob@x.com"),
        event(at, event_id="d", email=None),
    ]
    log = frame(spark, rows)
    copy = pseudonymised(log, SECRET)
    assert copy.schema.simpleString() == log.schema.simpleString()
    assert SECRET not in copy._jdf.queryExecution().toString()
    found = {r.event_id: r for r in copy.collect()}
    assert copy.count() == 5 and len(found) == 4
    bob = p("bob@x.com")
    assert found["a"].user_identity.email == bob and found["a"].source_ip_address == p("10.0.0.1")
    assert found["a"].response.error_message == f"{bob}, notbob@x.com and eve@y.org: no"
    assert found["a"].request_params == {"path": f"/Users/{bob}/of {bob}", "other": "/Users/eve@y.org", "ip": "10.0.0.1", "none": None}
    assert found["b"].user_identity.email == p("Bob@x.com ") != p("Bob@x.com") and found["b"].source_ip_address == ""
    assert found["b"].request_params == {"path": f"/Users/{p('al')}/x", "name": "al"}
    assert found["c"].user_identity.email == "System-User" and found["c"].response.error_message == f"for {p('Bob@x.com')}"
    assert found["d"].user_identity.email is None and found["d"].identity_metadata is None
    assert pseudonym_of("another")("bob@x.com") != bob


def test_no_address_is_left_in_the_copy(spark, sf0001):
    log = raw(spark, sf0001, "audit_log")
    copy = pseudonymised_copy_job(spark, sf0001, SECRET)
    assert copy.columns == log.columns and copy.count() == log.count()
    emails = {r[0].strip() for r in log.select("user_identity.email").distinct().collect() if r[0] and "@" in r[0]}
    text = "\n".join(str(r) for r in copy.collect())
    assert emails and not [e for e in emails if e in text]
    kept = ["event_id", "event_time", "event_date", "action_name", "response.status_code"]
    assert copy.select(*kept).exceptAll(log.select(*kept)).count() == 0
