"""Message-bus rows, batch or streaming: parsing, quarantine, re-keying, relays and counts."""
