"""Engagement analytics: clickstream activity and how it relates to purchases."""
