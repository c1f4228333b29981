"""Ready-to-run jobs: each takes a session and the folder holding the feeds.

Jobs use the nightly parameters (``lookupforge.spec.NIGHTLY``) and write any
tables under a fresh folder inside the session's shared checkpoint folder.
"""
