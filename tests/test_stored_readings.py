"""Test that jobs can load readings from the streaming ingest log without parsing JSON bodies."""

from parkcast.plans import live
from parkcast.sources.inputs import Inputs
from parkcast.streaming.stations import stream_reading_ingest
from tests import support
from tests.support import (
    append_parquet_file,
    observation,
    physical_plan,
    collect_sorted_rows,
    write_tables,
)


def test_ingest_log_can_replace_raw_observations(spark, tmp_path, out_dir):
    early_reading = observation(1, "2025-06-30T10:00:00Z", temperature=20.0)
    input_dir = write_tables(
        tmp_path,
        ballparks=[support.park(1, "S1")],
        forecast_refreshes=[support.refresh(7, "2025-07-01 12:00")],
        station_observations=[early_reading, early_reading, observation(2, "noon")],
    )
    log_inputs = Inputs(spark, [out_dir, input_dir])
    raw_inputs = Inputs(spark, [input_dir, out_dir])
    stream_reading_ingest(spark, input_dir, out_dir)
    initial_fingerprint = log_inputs.fingerprint("ballparks", "readings")

    append_parquet_file(
        input_dir, "station_observations", [observation(3, "2025-07-01T11:00:00Z")]
    )
    stream_reading_ingest(spark, input_dir, out_dir)
    assert log_inputs.fingerprint("ballparks", "readings") != initial_fingerprint
    assert collect_sorted_rows(log_inputs.readings(), "observation_id") == [
        (1,),
        (1,),
        (3,),
    ]
    assert log_inputs.readings().dtypes == raw_inputs.readings().dtypes
    assert collect_sorted_rows(log_inputs.readings()) == collect_sorted_rows(
        raw_inputs.readings()
    )
    assert "from_json" not in physical_plan(log_inputs.readings())
    assert "from_json" in physical_plan(raw_inputs.readings())

    context = live.observation_context(spark, [out_dir, input_dir])
    assert collect_sorted_rows(context, "refresh_id", "observation_id") == [(7, 3)]
