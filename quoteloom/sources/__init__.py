"""Readers and writers: input tables, stored datasets, Avro files and Kafka topics."""
