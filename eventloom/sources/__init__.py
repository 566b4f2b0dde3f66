"""Sources and sinks: input tables, Kafka topics, the warehouse and scratch space."""
