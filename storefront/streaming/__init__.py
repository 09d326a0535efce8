"""Structured Streaming jobs over the shop tables read as streams of files."""
