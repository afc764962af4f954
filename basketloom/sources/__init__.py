"""Readers for shop data and storage backends for tables and models."""
