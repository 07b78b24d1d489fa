"""DataFrame -> DataFrame jobs of the playback analytics application.

* ``validation``  - tolerant decode, checks, reject reasons, dead letters.
* ``plays``       - first-arrival dedup of PLAY events and view counts.
* ``catalog``     - strict catalog decode, snapshots, history, as-of state.
* ``trending``    - hopping-window counts, catalog enrichment, top-n.
* ``alerts``      - one-minute BUFFERING counts, storm alerts, episodes.
* ``stream_time`` - the running job's stream time, grace and updates.
* ``sessions``    - viewing sessions with an inactivity gap.
* ``events``      - lateness, repeated messages and id conflicts.
* ``replay``      - topic-dump scan, merge, counts and replay.
* ``ordering``    - skew-safe running aggregates in arrival order.
"""
