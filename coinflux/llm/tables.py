"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from coinflux.sources.sinks import written

__all__ = ["written"]
