from tests.compare import assert_rows_equal
from tests.inputs import T0
from tidemart.cli import main
from tidemart.views import register_views


def test_keywords_can_be_counted_in_sql(spark, inputs, capsys):
    inputs.search("Red LAMP")
    inputs.search("lamp")
    query = """SELECT concat(keyword, '=', count(*))
        FROM page_views JOIN phrase_keywords ON phrase = item LATERAL VIEW explode(keywords) AS keyword
        GROUP BY keyword"""
    main(["sql", query, "--input", inputs.deliver()])
    assert "lamp=2" in capsys.readouterr().out


def test_streaming_views_allow_interval_and_lookup_joins(spark, inputs, output):
    inputs.now = 60
    inputs.rows["dim_base_dic"] = [{"rowkey": "1101", "info": {"dic_name": "wallet"}}]
    inputs.version("line", 0, order_id=5)
    for event_time in (5, 6):
        inputs.change(
            "payment_info", "update", event_time, order_id=5, payment_type=1101
        )
    session = spark.newSession()
    register_views(session, inputs.deliver(), watermark_seconds=5)
    paid_lines_df = session.sql("""
        SELECT line.id, payment.ts, name, payment.processing_time > payment.arrived AS processed_later
        FROM line_versions line
        JOIN changes payment ON payment.data['order_id'] = line.order_id
            AND payment.event_time >= line.event_time AND payment.event_time <= line.event_time + INTERVAL 5 SECONDS
        LEFT JOIN dictionary ON code = payment.data['payment_type']""")
    paid_lines_df.writeStream.trigger(availableNow=True).start(
        output, checkpointLocation=f"{output}-restart"
    ).awaitTermination()
    assert_rows_equal(spark.read.parquet(output), [("line", T0 + 5, "wallet", True)])
