"""Approximate analytics using bounded-size sketches and sampling, for when exact computation is too expensive."""
