"""Webhook contract and commerce decoding on made-up messages with known verdicts."""

import datetime as dt
import hashlib
import hmac

from eventide.schemas import TOPIC_MESSAGES
from eventide.sources import topics as T

# A made-up signing key for the test.
KEY = b"test-key-not-real"


def sign(body):
    return hmac.new(KEY, body.encode("utf-8"), hashlib.sha256).hexdigest()


def msg(topic, offset, value, signature="auto"):
    if signature == "auto":
        signature = sign(value)
    return (topic, 0, offset, None, value, signature, dt.datetime(2026, 3, 2))


def test_webhook_checks(spark):
    ok = '{"id": "e1", "leadId": 7, "eventType": "form_fill", "occurredAt": "2026-03-02T10:00:00+02:00"}'
    rows = [
        msg("mkt.form_fill", 0, ok),
        msg("mkt.form_fill", 1, ok, signature=None),
        msg("mkt.form_fill", 2, ok, signature=sign(ok).upper()),
        msg("mkt.form_fill", 3, ok.replace("e1", "e2"), signature=sign(ok)),
        msg("mkt.form_fill", 4, "[1, 2]"),
        msg("mkt.form_fill", 5, '{"id": "", "leadId": 7, "eventType": "x", "occurredAt": "2026-03-02T10:00:00Z"}'),
        msg("mkt.form_fill", 6, '{"id": "e6", "leadId": null, "eventType": "x", "occurredAt": "2026-03-02T10:00:00Z"}'),
        msg("mkt.form_fill", 7, '{"id": "e7", "leadId": "n/a", "eventType": "x", "occurredAt": "2026-03-02T10:00:00Z"}'),
        msg("mkt.email_events", 8, '{"id": "e8", "leadId": 7, "eventType": "x", "occurredAt": "2026-03-02T10:00:00Z",'
                                   ' "campaignId": 1.5}'),
        msg("mkt.form_fill", 9, '{"id": "e9", "leadId": 7, "eventType": "x", "occurredAt": "yesterday"}'),
        msg("mkt.form_fill", 10, '{"id": "e10", "leadId": 7, "eventType": "x", "occurredAt": "2026-03-02T10:00:00'),
    ]
    checked = T.check_webhooks(spark.createDataFrame(rows, TOPIC_MESSAGES), KEY)
    got = {r["offset"]: r["reason"] for r in checked.collect()}
    assert got == {0: None, 1: "bad_signature", 2: None, 3: "bad_signature", 4: "unparseable",
                   5: "missing_field", 6: "missing_field", 7: "wrong_type", 8: "wrong_type", 9: "wrong_type",
                   10: "unparseable"}
    (rec,) = T.webhook_records(checked.where("offset = 0")).collect()
    assert rec["event_timestamp"] == dt.datetime(2026, 3, 2, 8, 0)
    status = {r["offset"]: r["status"] for r in T.signature_status(spark.createDataFrame(rows, TOPIC_MESSAGES),
                                                                    KEY).collect()}
    assert status[1] == "missing" and status[3] == "mismatch" and status[2] == "valid"


def test_commerce_decoding(spark):
    rows = [
        msg("shop.orders", 0, '{"order_id": "o1", "quantity": 2, "amount": 9.5, "event_time": "2026-03-02T10:00:00"}',
            None),
        msg("shop.orders", 1, '{"order_id": "o2", "quantity": "two", "event_time": "2026-03-02T10:00:00"}', None),
        msg("shop.orders", 2, '{"order_id": "o3", "quantity": 2.5, "event_time": "2026-03-02T10:00:00"}', None),
        msg("shop.orders", 3, '{"order_id": 3, "event_time": "2026-03-02T10:00:00"}', None),
        msg("shop.cart", 4, '{"event_id": "c1", "event_time": "2026-03-02T10:00:00.250Z"}', None),
        msg("shop.pageviews", 5, '{"view_id": "v1", "event_time": "2026-02-30T10:00:00"}', None),
        msg("shop.pageviews", 6, '{"view_id": "v2", "event_time": "2026-03-02T12:00:00-01:30", "extra": 1}', None),
        msg("shop.orders", 7, '', None),
        msg("shop.orders", 8, '{"order_id": "o9", "amount": null, "event_time": "2026-03-02T10:00:00"}', None),
    ]
    out = {r["offset"]: r for r in T.decode_commerce(spark.createDataFrame(rows, TOPIC_MESSAGES)).collect()}
    assert {k: v["reason"] for k, v in out.items()} == {
        0: None, 1: "wrong_type", 2: "wrong_type", 3: "missing_id", 4: None, 5: "bad_time", 6: None,
        7: "unparseable", 8: None}
    assert (out[0]["record_id"], out[0]["quantity"], out[0]["amount"]) == ("o1", 2, 9.5)
    assert out[4]["event_time"] == dt.datetime(2026, 3, 2, 10, 0, 0, 250000)
    assert out[6]["event_time"] == dt.datetime(2026, 3, 2, 13, 30)
    assert out[1]["record_id"] is None and out[1]["event_time"] is None
