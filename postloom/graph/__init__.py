"""Follow graph analytics. Edge tables have the columns ``user_id`` and ``friend_id``."""
