"""Quality rules on ordinary prose in scripts that the vocabulary spells letter by letter."""

import pyarrow as pa

from wxstar.llm import fertility

HINDI = """आज सुबह गाँव में हल्की बारिश हुई और किसान खेतों की ओर चल पड़े। बच्चे स्कूल जाने से पहले नदी के
किनारे खेल रहे थे। मेरी दादी ने चाय बनाई और पुरानी कहानियाँ सुनाईं। दोपहर तक बादल छँट गए तथा सूरज निकल आया।
बाज़ार में ताज़ी सब्ज़ियाँ सस्ती मिल रही थीं इसलिए माँ ने आलू, टमाटर और पालक खरीदे। शाम को हम सब छत पर बैठकर
तारे देखते रहे।"""
AMHARIC = """ዛሬ ጠዋት በመንደሩ ውስጥ ቀላል ዝናብ ዘነበ። ገበሬዎቹ ወደ እርሻቸው ሄዱ። ልጆች ወደ ትምህርት ቤት ከመሄዳቸው በፊት በወንዙ ዳር
ተጫወቱ። አያቴ ቡና አፈላች እና የድሮ ታሪኮችን ነገረችን። ከሰዓት በኋላ ደመናው ጠፋ፣ ፀሐይም ወጣች። በገበያ ላይ ትኩስ አትክልት በርካሽ
ይሸጥ ነበር ስለዚህ እናቴ ድንች፣ ቲማቲም እና ጎመን ገዛች። ማታ ሁላችንም ውጭ ተቀምጠን ከዋክብትን ተመለከትን። ነገ ደግሞ ወደ ከተማ እንሄዳለን።"""


def test_prose_in_other_scripts_is_kept_and_noise_is_not():
    stuck = " ".join("क" * n for n in range(1, 80))  # made-up noise: one key held down
    garbled = HINDI.encode().decode("latin-1")  # made-up damage: bytes read in the wrong encoding
    texts = [HINDI, AMHARIC, stuck, garbled, None, ""]
    rows = pa.RecordBatch.from_pydict({"text": pa.array(texts), "lang": pa.array(["hi", "am", "hi", "hi", None, None])})
    ((_, measures),) = fertility._measured([rows], fertility.vocabulary(), fertility.BANDS)
    assert measures["base_failed"].tolist() == [False, False, False, False, True, True], measures["n_words"]
    assert measures["kept"].tolist() == [True, True, False, False, False, False]
