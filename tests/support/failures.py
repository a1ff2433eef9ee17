"""Fault injection helpers that crash a job just before or after it publishes a result."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from chartcue.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopped_before_publishing(after=0):
    """Allow `after` results to publish, then crash between writing and publishing the next."""
    original_create_text = Folder.create_text
    publish_counter = count()

    def create_or_crash(folder, name, text):
        if next(publish_counter) == after:
            raise SimulatedCrash
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_or_crash):
        yield


@contextmanager
def stopped_after_publishing(results):
    """Crash once `results` results are published, before the last is recorded anywhere else."""
    original_create_text = Folder.create_text
    publish_counter = count(1)

    def create_then_crash(folder, name, text):
        original_create_text(folder, name, text)
        if next(publish_counter) == results:
            raise SimulatedCrash

    with patch.object(Folder, "create_text", create_then_crash):
        yield
