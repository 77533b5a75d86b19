"""Campaign analytics for creator posts on Spark: capture parsing, role-scoped reports, listings, bulk table
changes, entitlement trees and data-quality checks, all as DataFrame jobs."""
