"""Records and lines at the edge of what the decoders accept, all made up for these tests."""

from __future__ import annotations

import pytest

from sensorflow.functions import parse_finite_number
from sensorflow.operators.json import decode_population
from sensorflow.operators.xml import extract_xml, route_valid_records

LINE = '{"city":"A","country":"B","population_M":1.5,"updated_at_ts":"2024-03-01T05:00:00"}'


@pytest.mark.parametrize(("line", "error"), [
    (LINE, None), (f" {LINE} ", None), (LINE + " x", "malformed_json"), (LINE + LINE, "malformed_json"),
    (LINE + ",", "malformed_json"), (LINE + "," + LINE, "malformed_json"), ("[]", "malformed_json"), ("", "malformed_json"),
    ("{}", "missing_field"), ('{"end":1}', "missing_field"), ('{},"end"', "malformed_json"),
])
def test_population_line(spark, line, error):
    rows = spark.createDataFrame([(line,)], "line string")
    assert decode_population(rows).first()["error"] == error


BODY = "<city>A</city><temperature><value unit=\"celsius\">5</value></temperature><measured_at_ts>2024-03-01T05:00:00</measured_at_ts>"


@pytest.mark.parametrize(("record", "error"), [
    (f"<data>{BODY}</data>", None), (f"<data>{BODY}</data >", None), (f"<data><!-- </data> -->{BODY}</data>", None),
    ("<data/>", "missing_city"), (f"<data>{BODY}</data> x", "malformed_xml"), (f"<Data>{BODY}</Data>", "malformed_xml"),
    (f"<data>{BODY.replace('city>', 'City>')}</data>", "missing_city"), (f"<data>{BODY.replace('>5<', '>5\n<')}</data>", "bad_number"),
    (f"<data>{BODY.replace('00:00<', '00:00\n<')}</data>", "bad_timestamp"),
])
def test_xml_record(spark, record, error):
    rows = spark.createDataFrame([(record,)], "record string")
    assert route_valid_records(extract_xml(rows)).first()["error"] == error


def test_number_with_line_feed(spark):
    rows = spark.createDataFrame([("5\n",), ("5",)], "t string")
    assert [r[0] for r in rows.select(parse_finite_number(rows.t)).collect()] == [None, 5.0]
