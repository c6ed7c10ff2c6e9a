"""Readers for the input tables, decoders for stored responses, and the result store."""
