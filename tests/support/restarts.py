"""Helpers for feeding a streaming job incrementally and simulating crashes between runs."""

import time
from pathlib import Path


def feed_in_slices(source, target, feeds, slices=3):
    """Copy messages to ``target`` in batches by arrival time; equal timestamps may span batches."""
    messages = [(row, feed) for feed in feeds for row in source.messages(feed)]
    messages.sort(key=lambda item: item[0]["received_at"])
    for index in range(slices):
        batch = messages[
            len(messages) * index // slices : len(messages) * (index + 1) // slices
        ]
        for feed in feeds:
            target.add_messages(
                feed, [row for row, row_feed in batch if row_feed is feed]
            )
        yield index == slices - 1


def drop_last_commit(folder):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(folder.path).rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in commits_dir.iterdir():
            if file.name.strip(".").partition(".")[0] == str(last_batch_id):
                file.unlink()


def wait_until(condition, query, timeout_seconds=90):
    """Poll until ``condition`` holds, failing if ``query`` stops or the timeout expires."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert not query.awaitTermination(1), "the query stopped"
        assert time.monotonic() < deadline, "timed out"
