"""eventide: event, log and text analytics as Spark DataFrame and Structured Streaming jobs.

The package is organised by layer:

* ``sources``   - readers for the stored tables, the sensor-log topic and stream replays;
* ``functions`` - Column-level building blocks (strict JSON fields, timestamps, IP
  addresses, tokenizers, time zones);
* ``operators`` - DataFrame-to-DataFrame operators (decoding, routing, watermarks,
  windows, event patterns, time-range slicing, IP geolocation, word counts);
* ``plans``     - the batch jobs, each a function of ``(spark, data_dir)``;
* ``streaming`` - the Structured Streaming jobs and their checkpointed sinks.
"""

__all__ = ["session"]
