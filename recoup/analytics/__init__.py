"""Revenue, pricing and audience analytics by account, advertiser and channel."""
