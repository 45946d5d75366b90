"""Readers that turn stored tables and saved provider responses into typed DataFrames."""
