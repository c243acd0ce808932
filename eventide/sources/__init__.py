"""Readers for the stored tables, the sensor-log topic and stream replays."""
