"""Readers and writers for tables, CSV uploads, exports, daily partitions and model versions."""
