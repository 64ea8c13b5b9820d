"""Serving: request answers, merged prediction tables, partitioned writes and reports."""

from __future__ import annotations

import os
import tempfile

import pytest


def test_saved_models_are_found_again_without_fitting(spark, mid_dir, monkeypatch):
    from tabgrade.plans import model_jobs

    model_jobs.model_store(spark, mid_dir, ["dst"])
    monkeypatch.setattr(model_jobs, "_LOADED", {})  # as in a new process
    monkeypatch.setattr(model_jobs, "fit_models", None)
    assert model_jobs.saved_models(spark, mid_dir, ["dst"])["dst"].stages
