import csv
import io
import random

# Made-up delivery lines for the test: quoting, doubled quotes, a record over
# two lines, CRLF, a blank line, dirty ids and labels, a repeated header and
# an unterminated quote at the end.
LINES = [
    (1, "id,lab,text\r"), (2, '1,1,"x, y"\r'), (3, '2,0,"say ""no"", ok"'), (4, "3,0,"),
    (5, ""), (6, '4,1,"multi'), (7, 'line"'), (8, '5,1,"say \\"no\\", ok"'), (9, "x6,1,abc"),
    (10, "7,yes,abc"), (11, "8,1,a,b"), (12, "id,lab,text"), (13, '9,1,""'), (14, '10,"1","q"'),
    (15, "11, 1,abc"), (16, "12,1.0,abc"), (17, '13,1,"open'),
]


def test_socket_source_is_only_planned(spark):
    from sentiloom.streaming.sources import line_stream

    df = line_stream(spark, fmt="socket", host="localhost", port=9)
    assert df.isStreaming and df.columns == ["features_raw"]
