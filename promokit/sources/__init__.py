"""Readers for the order feeds and parameter tables, and Kafka endpoints."""
