"""Readers, payload decoders and writers. Every input and output has an explicit schema."""
