"""Word lists used by the text jobs.

Every list is a default only; each text operator takes its own list as a
parameter. All text profiles share the lists, so their reports can be compared.
"""

from __future__ import annotations

# The six travel aspects: food, lodging, transport, sightseeing, shopping, entertainment.
ASPECTS = ("食", "住", "行", "游", "购", "娱")

# Words that carry grammar rather than content.
STOPWORDS = (
    "我", "你", "他", "她", "它", "我们", "你们", "他们", "大家", "自己",  # pronouns
    "的", "地", "得", "了", "着", "过", "吗", "呢", "吧", "啊", "呀",  # particles
    "和", "或", "但是", "可是", "不过", "因为", "所以", "如果", "虽然", "然后", "还有",  # conjunctions
    "很", "太", "都", "也", "就", "还", "又", "再", "非常",  # adverbs
    "这个", "那个", "这里", "那里", "是", "有", "在", "会", "能", "要",  # pointers and auxiliaries
)

# Frequent words of the review texts, as ``review_vocabulary`` finds them, sorted by what they are about.
# For other texts, learn the vocabulary again and pass a lexicon of your own.
ASPECT_LEXICON = {
    "食": ("餐厅", "美食", "饭店", "早餐", "午餐", "晚餐", "味道", "小吃", "好吃", "难吃", "口味"),
    "住": ("酒店", "宾馆", "房间", "住宿", "入住", "卫生", "退房", "噪音", "前台", "干净"),
    "行": ("交通", "公交", "大巴", "路线", "堵车", "地铁", "自驾", "索道", "缆车", "步行"),
    "游": ("风景", "景色", "游玩", "拍照", "门票", "游览", "景点", "排队", "导游", "景区"),
    "购": ("特产", "购物", "价格", "超市", "小摊", "商场", "商店", "纪念品", "礼物", "便宜"),
    "娱": ("表演", "节目", "娱乐", "活动", "歌舞", "节日", "酒吧", "音乐", "夜景", "演出", "烟花"),
}

# Everyday travel and opinion words added to the segmentation vocabulary on top
# of the lexicon keywords (our own list).
TRAVEL_WORDS = (
    "推荐", "好评", "差评", "方便", "失望", "震撼", "热情", "服务", "值得", "不错",
    "满意", "喜欢", "漂亮", "美丽", "舒服", "舒适", "安静", "热闹", "拥挤", "人多",
    "划算", "性价比", "态度", "设施", "停车场", "售票", "排队时间", "时间", "下次",
    "一下", "朋友", "孩子", "家人", "周末", "假期", "天气", "空气", "山水", "古镇",
    "公园", "博物馆", "老街", "遗址", "寺庙", "湖边", "海边", "夜市", "一般", "还行",
)

# Stop word of the script-run word cloud.
SCRIPT_RUN_STOPWORDS = ("我们",)


def lexicon_pairs(lexicon: dict[str, tuple[str, ...]]) -> list[tuple[str, str]]:
    """Flatten an aspect lexicon to distinct (aspect_name, keyword) pairs."""
    seen: dict[tuple[str, str], None] = {}
    for aspect, words in lexicon.items():
        for word in words:
            seen[(aspect, word)] = None
    return list(seen)


def default_vocabulary() -> tuple[str, ...]:
    """Segmentation vocabulary: every lexicon keyword plus the travel words."""
    words: dict[str, None] = {}
    for keywords in ASPECT_LEXICON.values():
        for word in keywords:
            words[word] = None
    for word in TRAVEL_WORDS:
        words[word] = None
    return tuple(words)
